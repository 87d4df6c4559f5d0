"""Test type inference and the job that stores CSV records as a typed table."""

from reelworks import catalog
from reelworks.jobs import analysis, typed_records
from reelworks.operators.column_types import (
    apply_types,
    infer_types,
    merge_type_counts,
    type_profile,
)
from reelworks.sources.stored import StoredTable
from tests.support import assert_same_rows, collect_rows

VALUES_BY_TYPE = {
    "bigint": [
        "0",
        "-7",
        "+007",
        " 12\t",
        "9223372036854775807",
        "-9223372036854775808",
    ],
    "double": ["9223372036854775808", "1.0", "5.", ".5", "1e3", "2d", "NaN", " -inf "],
    "string": ["", " ", ".", "+", "1,234", "１２", "1 2", "12\x7f", "NA", "true", None],
}


def test_infers_expected_type_for_each_value(spark):
    cases = [
        (data_type, text)
        for data_type, values in VALUES_BY_TYPE.items()
        for text in values
    ]
    names = [f"c{index}" for index in range(len(cases))]
    df = spark.createDataFrame(
        [[text for _, text in cases]], ", ".join(f"{name} STRING" for name in names)
    )
    assert list(infer_types(df, names).values()) == [
        data_type for data_type, _ in cases
    ]
    assert (
        infer_types(df.limit(0), ["c0"]) == {"c0": "string"}
        and infer_types(df, []) == {}
    )


def test_last_row_widens_inferred_type_and_type_counts_merge(spark):
    columns = {
        "whole": "id",
        "`a.b`": "if(id = 49999, '0.5', string(id))",
        "text": "if(id = 49999, '?', string(id))",
    }
    df = spark.range(50_000).selectExpr(
        "id",
        *[f"string({expression}) AS {name}" for name, expression in columns.items()],
    )
    types = infer_types(df, df.columns[1:])
    assert types == {"whole": "bigint", "a.b": "double", "text": "string"}
    assert collect_rows(apply_types(df, types).where("id = 49999")) == [
        (49999, 49999, 0.5, "?")
    ]
    head_profile, tail_profile = (
        type_profile(df.where(predicate), list(types))
        for predicate in ("id < 100", "id >= 100")
    )
    assert_same_rows(
        merge_type_counts(head_profile.union(tail_profile)),
        type_profile(df, list(types)),
    )


def test_job_stores_columns_with_expected_types(spark, tmp_path):
    (tmp_path / "in").mkdir()
    header = "movie_id,title,year,rating_score,genres,countries,runtime,a.b\n"
    files = [
        header + "1,1984,1984.0,7,g,c, 113 ,1\n" + header + "x,007,,n/a,g,c,95,2.5\n",
        "never,Year\n",
    ]
    for index, text in enumerate(files):
        (tmp_path / "in" / f"{index}.csv").write_text(text)
    result = typed_records.run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(
        result.columns.where("column_name NOT IN ('genres', 'countries')"),
        [
            ("movie_id", 1, 0, 1, "string", "int", 1),
            ("title", 2, 0, 0, "bigint", "string", 2),
            ("year", 0, 1, 0, "double", "int", 1),
            ("rating_score", 1, 0, 1, "string", "double", 1),
            ("runtime", 2, 0, 0, "bigint", "bigint", 2),
            ("a.b", 1, 1, 0, "double", "double", 2),
            ("never", 0, 0, 0, "string", "string", 0),
            ("Year", 0, 0, 0, "string", "string", 0),
        ],
    )
    records = StoredTable(spark, str(tmp_path / "out" / "records")).read()
    assert records.columns == [*catalog.COLUMNS, "Year_", "a.b", "never", "runtime"]
    assert_same_rows(
        records.select("title", "runtime", "`a.b`"),
        [("1984", 113, 1.0), ("007", 95, 2.5)],
    )
    typed_df = analysis.run_sql(
        spark, str(tmp_path / "in"), "SELECT runtime, `a.b` FROM movies", typed=True
    )
    assert (typed_df.dtypes, collect_rows(typed_df)) == (
        [("runtime", "bigint"), ("a.b", "double")],
        [(113, 1.0)],
    )
