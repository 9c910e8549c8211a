"""DuckDB reference queries that reproduce the corpus reports or their rule-based columns."""

import string

_NORMALIZED_WORDS_EXPR = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

QUALITY_COUNTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(t, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS i,
           unnest(list_transform(range(1, len(words) - 3),
                                 lambda n: array_to_string(words[n : n + 4], ' '))) AS phrase
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(5) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_NORMALIZED_WORDS_EXPR} AS words FROM documents),
items AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest(list_transform(range(len(words) - size + 1),
                                 lambda n: array_to_string(words[n + 1 : n + size], ' '))) AS phrase
    FROM (SELECT item_id, {_NORMALIZED_WORDS_EXPR} AS words FROM benchmark) WHERE len(words) > 0
), windows AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS i,
           unnest(list_transform(range(len(words) - size + 1),
                                 lambda n: array_to_string(words[n + 1 : n + size], ' '))) AS phrase
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, count(DISTINCT item) AS n_ids,
           string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM (SELECT doc_id, item, unnest(range(i, i + size)) AS word
          FROM windows JOIN items USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(n_ids, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

REPEATED_PASSAGES_SQL = """
WITH docs AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents
), stretches AS MATERIALIZED (
    SELECT doc_id, first, data[first + 1 : first + 399] AS stretch
    FROM (SELECT doc_id, data, unnest(range(0, n_bytes - 199, 200)) AS first FROM docs)
), strings AS MATERIALIZED (
    SELECT doc_id, first + n AS i, md5_number(stretch[n + 1 : n + 200]) AS digest
    FROM (SELECT *, unnest(range(octet_length(stretch) - 199)) AS n FROM stretches)
), repeated AS (
    SELECT doc_id, i FROM strings
    WHERE digest IN (SELECT digest FROM strings GROUP BY digest HAVING count(*) > 1)
), gaps AS (
    SELECT doc_id, i AS stop, lag(i + 200) OVER (PARTITION BY doc_id ORDER BY i) AS start
    FROM (SELECT * FROM repeated UNION ALL SELECT doc_id, n_bytes FROM docs)
)
SELECT doc_id, n_bytes, (n_bytes - sum(stop - coalesce(start, 0)))::BIGINT AS n_removed,
       count(*) - 1 AS n_spans,
       sha256(unhex(string_agg(hex(data[coalesce(start, 0) + 1 : stop]), '' ORDER BY stop)))
           AS kept_sha256
FROM gaps JOIN docs USING (doc_id)
WHERE start IS NULL OR start < stop OR stop = n_bytes
GROUP BY doc_id, n_bytes"""

LICENSE_NAME_POSITIONS_SQL = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_NORMALIZED_WORDS_EXPR} AS words FROM documents),
phrases(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), places AS (
    SELECT doc_id, label, unnest(list_filter(
        range(len(words)), lambda n: words[n + 1 : n + len(phrase)] = phrase)) AS word
    FROM docs JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word,
       max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY doc_id"""
