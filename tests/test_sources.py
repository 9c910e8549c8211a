"""Tests for text ingestion, table I/O, model storage and versioned tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import (
    INF,
    NAN,
    TWO_COMPONENT_MODEL,
    SIX_POINTS,
    frame,
    make_points_df,
)
from tests.compare import assert_rows_equal
from tiedmix import (
    ArgumentError,
    InvalidModelError,
    Mixture,
    load_model,
    load_text,
    save_model,
)
from tiedmix.mixture import MODEL_SCHEMA
from tiedmix.sources import models
from tiedmix.sources.tables import infer_dimension, replace_table, scan_vectors
from tiedmix.sources.versions import Versions
from tiedmix.sources.workspace import resolve_output_folder

# All lines below, including the malformed ones, are synthetic test data.
VALID_LINES = {
    "1 | {1.5, -2}": (1, [1.5, -2.0]),
    "\t+007\t|\t{ .5 ,\t5. , 5.e2,+1E-2 }  ": (7, [0.5, 5.0, 500.0, 0.01]),
    "-9223372036854775808|{NULL,null,nAn}": (-(2**63), [None, None, NAN]),
    "0|{-INFINITY,+Infinity}": (0, [-INF, INF]),
    "000000000000000000000002|{1e999,1e-999,0.1000000000000000055511}": (
        2,
        [INF, 0.0, 0.1],
    ),
    "3|{}": (3, []),
    "4|{ \t}": (4, []),
    "\\N | {1}": (None, [1.0]),
    "5 | \\N": (5, None),
    "6|{" + "1," * 100_000 + "1}": (6, [1.0] * 100_001),
}
MALFORMED_LINES = [
    "pid | points",
    "9223372036854775808|{1}",
    "1.0|{1}",
    "|{1}",
    "1|",
    "1,{1}",
    "1|{1}|",
    "1|[1]",
    "1|{1",
    "1|{{1}}",
    "1|{1,}",
    "1|{,}",
    "1|{1 2}",
    "1|{.}",
    "1|{1e}",
    "1|{1d}",
    "1|{0x1F}",
    "1|{inf}",
    "1|{-NaN}",
    "1|{\\N}",
    "1|\\n",
    "1|{١}",
    "1|{ 1}",
    "1|{ınfinity}",
    "1|{1} ",
    "1|{1}\f",
]


def test_load_text_parses_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    lines = ["", " \t", "\\.", *VALID_LINES, " \\. ", *MALFORMED_LINES]
    (tmp_path / "text").mkdir()
    for name, line_ending in {"lf": "\n", "cr +%20": "\r", "crlf": "\r\n"}.items():
        (tmp_path / "text" / name).write_bytes(line_ending.join(lines).encode())
    points_df = load_text(
        spark, f"{tmp_path}/text", f"{tmp_path}/points", f"{tmp_path}/bad"
    )
    assert points_df.dtypes == [("pid", "bigint"), ("points", "array<double>")]
    assert_rows_equal(points_df, [*VALID_LINES.values()] * 3)
    quarantined_rows = spark.read.parquet(f"{tmp_path}/bad").collect()
    bad_records = [(Path(name).name, text) for name, text in quarantined_rows]
    assert_rows_equal(
        bad_records,
        [
            (name, line)
            for name in ("lf", "cr +%20", "crlf")
            for line in MALFORMED_LINES
        ],
    )


def test_scan_vectors_casts_to_double_without_filtering(spark):
    vectors = [[0.5, None, NAN], [], None, [0.1]]
    scanned_df = scan_vectors(spark, frame(spark, zip(vectors), "v array<float>"), "v")
    assert_rows_equal(
        scanned_df, zip([*vectors[:3], [0.10000000149011612]]), tolerance=0
    )
    with pytest.raises(ArgumentError, match="'v' is array<string>"):
        scan_vectors(spark, frame(spark, [], "v array<string>"), "v")


def test_infer_dimension_returns_most_common_length(spark):
    df = make_points_df(spark, [[1.0] * 9, *[[]] * 9, *[None] * 9, *SIX_POINTS])
    assert infer_dimension(df, "points") == 2


def test_model_round_trip_is_lossless(spark, out):
    save_model(spark, TWO_COMPONENT_MODEL, out)
    assert load_model(spark, out).as_row() == TWO_COMPONENT_MODEL.as_row()


@pytest.mark.parametrize("replace", [replace_table, models.replace_model])
@pytest.mark.parametrize("in_catalog", [False, True])
def test_failed_write_preserves_existing_model(spark, out, replace, in_catalog):
    table = f"kept_by_{replace.__name__}" if in_catalog else f"{out}/model"
    replace(models.model_to_dataframe(spark, TWO_COMPONENT_MODEL), table)
    new_model = Mixture.around([[1, 2, 3]])
    failing_df = (
        models.model_to_dataframe(spark, new_model)
        .repartition(1)
        .selectExpr("*", "int(raise_error('stop')) n")
    )
    with pytest.raises(Exception, match="stop"):
        replace(failing_df, table)
    assert load_model(spark, table).as_row() == TWO_COMPONENT_MODEL.as_row()
    save_model(spark, new_model, table)
    assert load_model(spark, table).as_row() == new_model.as_row()


def test_save_model_is_atomic_for_concurrent_readers(spark, out):
    versions = [TWO_COMPONENT_MODEL, Mixture.around([[1, 2, 3]])]
    save_model(spark, TWO_COMPONENT_MODEL, out)
    with ThreadPoolExecutor(1) as pool:
        futures = [pool.submit(save_model, spark, model, out) for model in versions * 8]
        while not futures[-1].done():
            assert load_model(spark, out).digest in {model.digest for model in versions}
    assert not any(future.exception() for future in futures)


def test_load_model_requires_exactly_one_complete_row(spark):
    model_df = models.model_to_dataframe(spark, TWO_COMPONENT_MODEL)
    for invalid_df, error_pattern in (
        (model_df.limit(0), "none"),
        (model_df.union(model_df), "several"),
    ):
        with pytest.raises(InvalidModelError, match=error_pattern):
            load_model(spark, invalid_df)
    for read_fn in (models.check_models, lambda df: load_model(spark, df)):
        with pytest.raises(ArgumentError, match="mean_matrix"):
            read_fn(model_df.drop("mean_matrix"))


def test_large_catalog_is_read_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(
        models, "NUMBERS_PER_SCAN", 2 * models.count_model_parameters(2, 2)
    )
    rows = [(name, *TWO_COMPONENT_MODEL.as_row().values()) for name in "abcde"] + [
        ("f", None, None, None)
    ]
    batches = models.iter_valid_model_batches(
        frame(spark, rows, f"model_name string, {MODEL_SCHEMA}"), 2
    )
    assert ["".join(batch) for batch in batches] == ["ab", "cd", "e"]


def test_replace_table_rejects_input_and_non_table_paths(spark, tmp_path):
    df = make_points_df(spark, SIX_POINTS)
    replace_table(df, f"{tmp_path}/table")
    assert replace_table(df.limit(2), f"{tmp_path}/table").count() == 2
    stored_df = replace_table(df, f"{tmp_path}/with space")
    with pytest.raises(ArgumentError, match="also the input"):
        replace_table(stored_df, f"{tmp_path}/with space/")
    assert stored_df.count() == 6
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ArgumentError, match="will not replace"):
            replace_table(df, str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_output_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ArgumentError, match="spark.checkpoint.dir"):
        resolve_output_folder(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert resolve_output_folder(session).startswith("hdfs:///shared/tiedmix/")


def test_versions_are_immutable_and_hidden_until_committed(spark, tmp_path):
    table = Versions(spark, str(tmp_path))
    assert table.read_row() is None and table.next_number() == 0
    table.write_row(2, {"id": 2})
    table.write(10, spark.range(10, 11))
    table.write(10, spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            11, spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id")
        )
    assert table.numbers() == [2, 10] and table.read_row() == {"id": 10}
    table.write(11, spark.range(11, 12))
    assert_rows_equal(table.read_all(), [[2], [10], [11]])
