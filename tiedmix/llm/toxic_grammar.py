"""A weighted grammar for abusive clauses, composed of five finite-state transducers.

The insult and threat transducers emit matches. The target, negation and reported-speech transducers
each track their own context and add a tag and a weight to matches in their scope. As a result, "you
idiot", "you are no idiot" and "he called her an idiot" score differently. Weights are log-odds.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiedmix.llm.arrays import HashIndex, sorted_distinct
from tiedmix.llm.transducers import Arc, Transducer, compose, build_transition_table
from tiedmix.llm.words import (
    CASE_SENSITIVE_TABLE,
    CASE_FOLD_TABLE,
    Words,
    split_words,
    to_utf8_bytes,
)

TOKEN_KINDS = (
    "other",
    "end",
    "quote",
    "insult",
    "violence",
    "intent",
    "target",
    "negation",
    "contrast",
    "report",
)
MATCH_TAGS = ("insult", "threat", "aimed", "negated", "reported")

# English, German, French and Spanish words by token kind, with apostrophes removed. A trailing "*"
# marks a stem. The insults are only a seed list: most are learned from labels.
WORD_LISTS = {
    "end": ".",
    "quote": '"',
    "insult": "bastard* cretin* dumbass* idiot* imbecile* moron* scumbag* stupid "
    "dummkopf trottel abruti* connard* crétin* imbécil* estúpid* gilipollas",
    "violence": "beat hurt kill murder punch shoot stab strangle "
    "töte töten umbringen frapper tuer golpear matar",
    "intent": "gonna ill shall should wanna will going want werde werden vais allons voy vamos",
    "target": "you your youre yours yourself yourselves "
    "dich dir euch toi tu vous usted ustedes eres",
    "negation": "aint arent cannot cant didnt doesnt dont isnt neither never no nobody nor not "
    "wasnt werent wont wouldnt nicht nie niemals kein keine pas jamais nunca jamás",
    "contrast": "although but however yet aber sondern mais pero sino",
    "report": "according alleged called calling calls claimed claims quoted reported said says "
    "shouted wrote nannte sagte schrieb dit déclaré selon dijo escribió según",
}
DEFAULT_WEIGHTS = {
    "insult": 1.0,
    "threat": 1.5,
    "aimed": 1.5,
    "negated": -4.5,
    "reported": -3.5,
}

_PROXIMITY_WINDOW = 4
# Map clause terminators to a period and keep double quotes. Other ASCII punctuation separates words.
_PUNCTUATION_TABLE = bytes(
    (
        ord(".")
        if byte in b".!?;\n"
        else byte if byte == ord('"') else CASE_FOLD_TABLE[byte]
    )
    for byte in range(256)
)
_TYPOGRAPHY_TO_ASCII = {
    "“”„«»": '"',
    "’‘": "'",
    "…。": ".",
    "—–¡¿\N{NO-BREAK SPACE}": " ",
}
_REPLACEMENTS = [
    (c.encode(), replacement.encode())
    for chars, replacement in _TYPOGRAPHY_TO_ASCII.items()
    for c in chars
]


class Token(NamedTuple):
    """A word's token kind and the tags of the match that ends at it, if any."""

    kind: str
    tags: tuple[str, ...] = ()


class Clause(NamedTuple):
    """A matched clause: its text's row index in the batch, and its highest-weight match."""

    owner: int
    tags: tuple[str, ...]
    weight: float


def default_lexicon() -> dict[str, str]:
    """Return a mapping from each built-in word and stem to its token kind."""
    return {word: kind for kind, words in WORD_LISTS.items() for word in words.split()}


@dataclass(frozen=True)
class Grammar:
    """Model parameters: the lexicon, per-tag weights and the log-odds of a text with no match."""

    lexicon: Mapping[str, str] = field(default_factory=default_lexicon)
    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    background: float = -4.0

    def transducer(self) -> Transducer:
        """Compose the five transducers into one."""
        return compose(
            _build_insult_transducer(self.weights["insult"]),
            _build_threat_transducer(self.weights["threat"]),
            _build_scope_transducer("target", "aimed", self.weights["aimed"]),
            _build_scope_transducer("negation", "negated", self.weights["negated"]),
            _build_reported_speech_transducer(self.weights["reported"]),
        )


def tokenize_clauses(texts: pa.Array) -> Words:
    """Lowercase and tokenize texts, emitting clause terminators and quotes as separate tokens."""
    normalized = []
    for text in to_utf8_bytes(pc.utf8_lower(texts)):
        if not text.isascii():
            for char, replacement in _REPLACEMENTS:
                if char[0] in text:
                    text = text.replace(char, replacement)
        text = text.translate(_PUNCTUATION_TABLE, b"'") + b"."
        normalized.append(text.replace(b".", b" . ").replace(b'"', b' " '))
    return split_words(pa.array(normalized, pa.large_binary()), CASE_SENSITIVE_TABLE)


class ClauseMatcher:
    """A grammar compiled to lookup tables that can be broadcast to executors."""

    def __init__(self, grammar: Grammar):
        self._arcs = build_transition_table(
            grammar.transducer(), [Token(kind) for kind in TOKEN_KINDS]
        )
        self._tables = []
        widths = {
            entry: len(entry.encode()) - 1 if entry[-1] == "*" else 0
            for entry in grammar.lexicon
        }
        # Longer stems override shorter ones, and whole words override all stems.
        for width in sorted(set(widths.values()), key=lambda width: width or np.inf):
            entries = [entry for entry in widths if widths[entry] == width]
            words = split_words(
                pa.array([entry.rstrip("*") for entry in entries]), CASE_SENSITIVE_TABLE
            )
            hashes = words.stems(width)[1]
            kinds = np.array(
                [TOKEN_KINDS.index(grammar.lexicon[entry]) for entry in entries],
                np.uint8,
            )
            self._tables.append((width, HashIndex(hashes), kinds[np.argsort(hashes)]))

    def clauses(self, texts: pa.Array) -> Iterator[Clause]:
        """Yield each clause's best match, skipping clauses with no insult or violence token."""
        words = tokenize_clauses(texts)
        kinds = self._kinds(words)
        offsets = np.r_[0, np.flatnonzero(kinds == TOKEN_KINDS.index("end")) + 1]
        is_trigger = (kinds == TOKEN_KINDS.index("insult")) | (
            kinds == TOKEN_KINDS.index("violence")
        )
        clause_indices = sorted_distinct(
            np.searchsorted(offsets, np.flatnonzero(is_trigger), "right") - 1
        )
        row_indices = (
            np.searchsorted(words.hashes.bounds, offsets[clause_indices], "right") - 1
        )
        for clause_idx, row_idx in zip(clause_indices.tolist(), row_indices.tolist()):
            state, best_match = 0, None
            for kind in kinds[offsets[clause_idx] : offsets[clause_idx + 1]].tolist():
                state, token, weight = self._arcs[state][kind]
                if token.tags and (best_match is None or weight > best_match.weight):
                    best_match = Clause(row_idx, token.tags, weight)
            if best_match:
                yield best_match

    def _kinds(self, words: Words) -> np.ndarray:
        kinds = np.zeros(len(words.starts), np.uint8)
        for width, index, entry_kinds in self._tables:
            word_indices, hashes = words.stems(width)
            found, entry_indices = index.find(hashes)
            kinds[word_indices[found]] = entry_kinds[entry_indices]
        return kinds


def _make_tagged_arc(state, token: Token, tag: str, weight: float) -> Arc:
    return Arc(state, Token(token.kind, (*token.tags, tag)), weight)


def _build_insult_transducer(weight: float) -> Transducer:
    """Build a transducer that matches every insult token."""

    def transition(state: None, token: Token) -> Arc:
        if token.kind == "insult":
            return _make_tagged_arc(state, token, "insult", weight)
        return Arc(state, token)

    return Transducer(None, transition)


def _build_threat_transducer(weight: float) -> Transducer:
    """Match an intent token closely followed by violence and target tokens, in either order."""
    idle_state = (frozenset(), 0)

    def transition(state: tuple[frozenset, int], token: Token) -> Arc:
        pending_kinds, tokens_left = state
        if token.kind == "intent":
            return Arc((frozenset({"violence", "target"}), _PROXIMITY_WINDOW), token)
        if pending_kinds == {token.kind}:
            return _make_tagged_arc(idle_state, token, "threat", weight)
        if token.kind in pending_kinds:
            return Arc((pending_kinds - {token.kind}, _PROXIMITY_WINDOW // 2), token)
        return Arc(
            (pending_kinds, tokens_left - 1) if tokens_left > 1 else idle_state, token
        )

    return Transducer(idle_state, transition)


def _build_scope_transducer(kind: str, tag: str, weight: float) -> Transducer:
    """Tag matches that end within the proximity window of a ``kind`` token, up to any contrast word."""

    def transition(tokens_left: int, token: Token) -> Arc:
        tokens_left = (
            _PROXIMITY_WINDOW + 1
            if token.kind == kind
            else 0 if token.kind == "contrast" else tokens_left
        )
        next_state = max(tokens_left - 1, 0)
        return (
            _make_tagged_arc(next_state, token, tag, weight)
            if tokens_left and token.tags
            else Arc(next_state, token)
        )

    return Transducer(0, transition)


def _build_reported_speech_transducer(weight: float) -> Transducer:
    """Tag matches inside quotes, or after a reporting verb and before a contrast word ("but")."""

    def transition(speech_mode: str, token: Token) -> Arc:
        if token.kind == "quote":
            speech_mode = "own" if speech_mode == "quoted" else "quoted"
        elif speech_mode != "quoted":
            speech_mode = {"report": "indirect", "contrast": "own"}.get(
                token.kind, speech_mode
            )
        is_reported = token.tags and speech_mode != "own"
        return (
            _make_tagged_arc(speech_mode, token, "reported", weight)
            if is_reported
            else Arc(speech_mode, token)
        )

    return Transducer("own", transition)
