"""End-to-end job tests on eleven records with manually verifiable results."""

import datetime
import logging
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelworks import catalog, cli
from reelworks.jobs import analysis, cleaning, genre_means, publishing, word_count
from reelworks.plans import preparation, repairs, reports, updates
from reelworks.queries import inputs
from reelworks.queries.expected import load_expected_sql
from reelworks.queries.registry import named_queries
from reelworks.session import build_session
from reelworks.sources.stored import StoredTable
from reelworks.sources.tables import SCHEMAS, read_table, table_path
from tests.support import assert_same_rows, collect_rows, settings

# Synthetic data: each record has one kind of data quality issue, and only the last file has a runtime column.
FILES = {
    "1.csv": '''\
movie_id,title,original_title,year,rating_score,rating_count,collect_count,genres,countries,directors,summary
1,Alpha,A,1994.0,9.0,100,10,Drama/Crime,US,D1,"two
lines, with ""quotes"""
2,乙,,1999,8.0,300,,Drama,中国大陆/US,,
3,Gamma,G,2000,,200,30,Comedy,FR,D3,s
4,Delta,D,,4.0,900,40,Drama,US,D4,s
x5,Eps,E,2001,5.0,50,50,Drama,US,D5,s
6,,Z,2002,6.0,60,60,Drama,US,D6,s
7,Eta,H,2009.7,7.0,,70,Drama//Drama,US/,D7,s
8,Theta,T,2010,8.0,300,80,Comedy,,D8,s
9,Iota,I,2011,8.0,"1,234",90,,FR,D9,s
''',
    "2.csv": """\
runtime,title,movie_id,original_title,year,rating_score,rating_count,collect_count,genres,countries,directors,summary
95,Kappa,10,K,1990,8.0,300,100,Crime/ Drama,US,D10,s
,Alpha again,1,A,1995,2.0,1,5,Horror,UK,D1,s
""",
}
EXPECTED_GENRE_STATS = [
    ("Drama", 4, 7.75, 200.0),
    ("Crime", 2, 8.5, 200.0),
    ("", 1, 7.0, None),
    (" Drama", 1, 8.0, 300.0),
]


@pytest.fixture
def source(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    for name, text in FILES.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    return str(tmp_path / "in")


@pytest.fixture
def logged(caplog):
    caplog.set_level(logging.INFO, "reelworks.report")
    return caplog


def test_cleaning_job(spark, source, tmp_path, logged):
    result = cleaning.run(spark, source, str(tmp_path / "out"))
    assert (
        result.fills
        == {"rating_score": 6.5, "rating_count": 200, "collect_count": 50}
        | catalog.PLACEHOLDERS
    )

    films = {
        film.movie_id: film
        for film in StoredTable(spark, str(tmp_path / "out" / "films")).read().collect()
    }
    assert sorted(films) == [1, 2, 3, 7, 8, 9, 10]
    assert films[1].summary == 'two\nlines, with "quotes"'
    assert films[2][:11] == (
        2,
        "乙",
        "未知",
        1999,
        8.0,
        300,
        50,
        "Drama",
        "中国大陆/US",
        "未知",
        "暂无简介",
    )
    assert films[10].extra_fields == {"runtime": "95"}

    profile_df = result.reports["columns"]
    missing_pct = {
        row.column_name: row.missing_pct
        for row in profile_df.where("stage = 'before'").collect()
    }
    assert missing_pct == dict.fromkeys(catalog.COLUMNS, 9.09) | {
        "rating_count": 18.18,
        "runtime": 90.91,
    }
    assert collect_rows(result.reports["row_counts"]) == [(11, 7, 4)]
    assert_same_rows(
        profile_df.where("column_name = 'rating_score'").select(
            "stage", "n", "mean", "stddev", "min", "max"
        ),
        [("before", 10, 6.5, 2.2236, 2.0, 9.0), ("after", 7, 7.7857, 0.8092, 6.5, 9.0)],
        tolerance=1e-4,
    )
    assert all(
        title in logged.text
        for title in [*cleaning.TITLES.values(), "year: integer", "11 | 7 | 4"]
    )


def test_clean_profiles_all_columns_and_writes_all_reports(
    spark, source, tmp_path, logged
):
    extra_cols = [f"extra {i}" for i in range(150)]
    (Path(source) / "3.csv").write_text(
        ",".join(extra_cols[:100]) + "\n" + ",".join(["x"] * 100)
    )
    (Path(source) / "4.csv").write_text(",".join(extra_cols[100:]))
    cli.main(["clean", source, "--output", str(tmp_path / "out")])
    report_dfs = {
        name: StoredTable(spark, str(tmp_path / "out" / name)).read()
        for name in cleaning.TITLES
    }
    expected = [
        (stage, name)
        for stage in ("before", "after")
        for name in [*catalog.COLUMNS, "runtime", *extra_cols]
    ]
    assert_same_rows(report_dfs["columns"].select("stage", "column_name"), expected)
    assert all(f"'{stage}' | '{name}'" in logged.text for stage, name in expected)
    assert collect_rows(report_dfs["row_counts"]) == [(12, 7, 5)]
    assert (
        report_dfs["sample_before"].count() == report_dfs["sample_after"].count() == 5
    )


def test_analysis_job(spark, source, tmp_path, logged):
    result = analysis.run(spark, source, str(tmp_path / "out"))
    report_rows = {
        name: collect_rows(df.drop("position")) for name, df in result.reports.items()
    }
    assert report_rows["genre_stats"] == EXPECTED_GENRE_STATS
    assert [title for title, *_ in report_rows["most_rated"]] == [
        "乙",
        "Kappa",
        "Alpha",
    ]
    assert report_rows["decade_trend"] == [(1990, 3, 8.33, 233.0), (2000, 1, 7.0, None)]
    assert [
        (title, country, rank)
        for title, *_, country, rank in report_rows["country_top_movies"]
    ] == [
        ("Alpha", "US", 1),
        ("乙", "US", 2),
        ("Kappa", "US", 3),
        ("乙", "中国大陆", 1),
    ]
    assert report_rows["country_genre_stats"] == []
    assert collect_rows(reports.country_genre_stats(result.films, min_count=1)) == [
        ("US", "Drama", 4, 7.75),
        ("US", "Crime", 2, 8.5),
        ("US", " Drama", 1, 8.0),
        ("中国大陆", "Drama", 1, 8.0),
    ]
    assert collect_rows(spark.sql("SELECT movie_id FROM movies ORDER BY 1")) == [
        (1,),
        (2,),
        (7,),
        (10,),
    ]
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "out" / "genre_stats"))
        .read()
        .drop("position"),
        EXPECTED_GENRE_STATS,
    )
    assert "7 | 'Eta' | 2009 | 7.0 | None | 'Drama//Drama' | 'US/' | 4" in logged.text


def test_genre_means_job(spark, source, logged):
    result = genre_means.run(spark, source)
    assert collect_rows(result.genres) == [
        *EXPECTED_GENRE_STATS,
        ("Comedy", 1, 8.0, 300.0),
    ]
    assert f"{result.seconds:.4f} seconds" in logged.text


def test_word_count_job_accepts_lines_or_files(spark, tmp_path):
    lines = ["red fox  red", " Red\tfox, ", f"甲{chr(0x3000)}乙\xa0red 😀 ｚ", ""]
    expected = [
        ("Red", 1),
        ("fox", 1),
        ("fox,", 1),
        ("red", 3),
        ("乙", 1),
        ("甲", 1),
        ("ｚ", 1),
        ("😀", 1),
    ]
    (tmp_path / "lines.txt").write_text("\n".join(lines), encoding="utf-8")
    assert collect_rows(word_count.run(spark, [*lines, None])) == expected
    assert collect_rows(word_count.run(spark, str(tmp_path))) == expected
    assert collect_rows(word_count.run(spark, [])) == []


def test_sql_binds_named_parameters(spark, source):
    statement = "SELECT title FROM (SELECT * FROM (SELECT * FROM movies WHERE year < :before)) WHERE rating_score > 8"
    films_df = analysis.prepare_films(spark, source)
    assert collect_rows(preparation.run_sql(films_df, statement, {"before": 2000})) == [
        ("Alpha",)
    ]


def test_sql_exposes_extra_columns_with_arbitrary_names(spark, source):
    header = "movie_id,title,year,rating_score,genres,countries,file_id,a.b`c,Title,\n"
    (Path(source) / "3.csv").write_text(
        header + "20,T,2000,5,g,c,f,dotted,upper,nameless"
    )
    statement = "SELECT file_id, `a.b``c`, Title_, _, runtime, absent FROM movies WHERE movie_id = 20"
    result_df = analysis.run_sql(spark, source, statement, expected=["absent"])
    assert collect_rows(result_df) == [("f", "dotted", "upper", "nameless", None, None)]


def test_user_sql_runs_in_ansi_mode(spark):
    with settings(spark, {"spark.sql.ansi.enabled": "true"}):
        spark.conf.unset("spark.sql.ansi.enabled")
        assert (
            build_session(runs_user_sql=True).conf.get("spark.sql.ansi.enabled")
            == "true"
        )
        assert build_session().conf.get("spark.sql.ansi.enabled") == "false"


def test_cleaning_is_idempotent(spark, odd_dir):
    typed_df = inputs.load_typed_records(spark, odd_dir)
    cleaned_df = preparation.clean(
        typed_df.where(~F.col("rating_score").eqNullSafe(float("-inf")))
    )
    assert_same_rows(
        preparation.clean(preparation.cast_numeric_columns(cleaned_df), order_by=()),
        cleaned_df,
    )


def test_mean_fill_value_is_nan_with_positive_and_negative_infinity(spark, odd_dir):
    assert math.isnan(
        preparation.fill_values(inputs.load_typed_records(spark, odd_dir))[
            "rating_score"
        ]
    )


def test_republishing_overwrites_all_partitions(spark, odd_dir, tmp_path):
    cleaned_df = inputs.load_cleaned_films(spark, odd_dir)
    publishing.publish(cleaned_df, str(tmp_path))
    published_df = publishing.publish(cleaned_df.where("year = 1994"), str(tmp_path))
    assert_same_rows(published_df.drop("decade"), cleaned_df.where("year = 1994"))
    assert all("/decade=1990/" in file for file in published_df.inputFiles())


def test_incomplete_output_is_not_published(spark, odd_dir, tmp_path, monkeypatch):
    cleaned_df = inputs.load_cleaned_films(spark, odd_dir)
    write = StoredTable._write
    monkeypatch.setattr(
        StoredTable,
        "_write",
        lambda table, df, *args: write(table, df.where("year <> 1994"), *args),
    )
    with pytest.raises(publishing.IncompleteOutputError):
        publishing.publish(cleaned_df, str(tmp_path))
    assert not StoredTable(spark, str(tmp_path)).exists()


def test_proposes_repairs_for_malformed_numbers(spark):
    years = ["1994年", "１９９４", "1994-05-01", "9999年", "soon", "1994"]
    scores = ["7,5", "8.1/10", "\xa07.5", "12/10", "n/a", None]
    counts = ["1,234", "1,234", "1e3", "12,34", "3000000000", "1.25e1"]
    rows = [
        (n, f"m{n}", *values, None)
        for n, values in enumerate(zip(years, scores, counts, strict=True))
    ]
    schema = "src_order INT, " + ", ".join(
        f"{name} STRING" for name in catalog.NUMERIC_TYPES
    )
    assert_same_rows(
        repairs.propose_number_repairs(spark.createDataFrame(rows, schema)),
        [
            ("year", "1994年", 1, "year_suffix", 1994.0),
            ("year", "１９９４", 1, "plain", 1994.0),
            ("year", "1994-05-01", 1, "date", 1994.0),
            ("rating_score", "7,5", 1, "decimal_comma", 7.5),
            ("rating_score", "8.1/10", 1, "out_of_ten", 8.1),
            ("rating_score", "\xa07.5", 1, "plain", 7.5),
            ("rating_count", "1,234", 2, "thousands", 1234.0),
            ("rating_count", "1e3", 1, "exponent", 1000.0),
        ],
    )


def create_table_df(spark, table: str, rows: list[dict]):
    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    return spark.createDataFrame(
        [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def test_score_history_builds_validity_intervals(spark):
    def day(day_of_month: int | None):
        return day_of_month and datetime.datetime(2025, 3, day_of_month)

    # Covers a reverted score, a duplicate fetch, a missing score, a null timestamp and a timestamp tie.
    fetches = [
        (1, 1, "7"),
        (2, 2, "7.0"),
        (2, 2, "7.0"),
        (3, 3, "n/a"),
        (4, 4, "8"),
        (5, None, "1"),
        (6, 4, "7"),
    ]
    film = {"movie_id": "1", "title": "A", "year": "2000"}
    rows = [
        film | {"update_id": n, "fetched_at": day(day_num), "rating_score": score}
        for n, day_num, score in fetches
    ]
    assert_same_rows(
        updates.score_history(create_table_df(spark, "movie_updates", rows)),
        [
            (1, 1, 7.0, day(1), day(4), 2),
            (1, 4, 8.0, day(4), day(4), 1),
            (1, 6, 7.0, day(4), None, 1),
        ],
    )


def test_consolidate_films_fills_missing_fields_from_duplicates(spark):
    rows = [
        {
            "src_order": 9,
            "movie_id": "1",
            "title": "Late",
            "year": "2001",
            "rating_score": "6",
            "genres": "Drama",
        },
        {
            "src_order": 2,
            "movie_id": "1.0",
            "title": "First",
            "year": "soon",
            "rating_score": "NaN",
        },
        {"src_order": 5, "movie_id": "01", "year": "1999"},
        {"src_order": 6, "movie_id": "2", "title": "Alone"},
        {"src_order": 7, "movie_id": "m3", "title": "No id"},
    ]
    result_df = repairs.consolidate_films(
        preparation.cast_numeric_columns(create_table_df(spark, "movies_raw", rows))
    )
    assert_same_rows(
        result_df.select(
            "movie_id", "title", "year", "rating_score", "genres", "recovered_count"
        ),
        [(1, "First", 1999, 6.0, "Drama", 3), (2, "Alone", None, None, None, 0)],
    )


def test_normalize_labels_canonicalizes_and_deduplicates(spark):
    films = [
        (1, "Drama/Crime", "US"),
        (2, "Drama", None),
        (3, "Crime/ drama//DRAMA", "us /US"),
        (4, "/ ", "US"),
    ]
    assert_same_rows(
        repairs.normalize_labels(
            spark.createDataFrame(
                films, "movie_id INT, genres STRING, countries STRING"
            )
        ),
        [
            (1, "Drama/Crime", "US"),
            (2, "Drama", None),
            (3, "Crime/Drama", "US"),
            (4, None, "US"),
        ],
    )


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        ("clean {csv}", "11 | 7 | 4"),
        ("analyze {csv}", "1 | 1990 | 3 | 8.33 | 233.0"),
        ("genre-means {csv}", "'Comedy' | 1 | 8.0 | 300.0"),
        ("sql {csv} TABLE`movies` --rows 1", "only the first 1 rows"),
        ("sql {csv} SELECT(avg(to_int(runtime)))FROM`movies`", "95.0"),
        ("sql {csv} SELECT(typeof(runtime))FROM`movies` --typed", "'bigint'"),
        ("type {csv} {out}", "'runtime' | 1 | 0 | 0 | 'bigint' | 'bigint' | 1"),
        ("access-log {log} {out}", "'other' | "),
        ("audit {csv}", "2 | 0 | 0 | '' | 'runtime'"),
        ("land {csv} {out}", "9 | 3 | 0 | 6 | 900"),
        ("word-count {lines}", "'fox' | "),
        ("publish {export} {out}", "total_rating_count"),
        ("export-csv {export} {out}", "films read back"),
        ("quarantine {export} {out}", "'no_title' | "),
        ("merge {updates} {out} --start-from {export}", "'updated' | "),
        ("stream word-counts {lines} {out}", "'fox' | "),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_line(spark, source, odd_dir, tmp_path, logged, arguments, shown):
    tables = {
        "lines": "text_lines",
        "export": "movies_raw",
        "updates": "movie_updates",
        "log": "backend_log",
    }
    paths = {name: table_path(odd_dir, table) for name, table in tables.items()}
    cli.main(
        [
            argument.format(csv=source, out=tmp_path / "out", **paths)
            for argument in arguments.split()
        ]
    )
    assert shown in logged.text


def test_cli_writes_shows_and_lists_named_queries(
    spark, odd_dir, tmp_path, logged, capsys
):
    cli.main(["query", "cleaning_audit", odd_dir, "--output", str(tmp_path)])
    cli.main(["show", str(tmp_path)])
    assert "'analysis' | 1500 | " in logged.text
    cli.main(["queries"])
    assert {line.split()[0] for line in capsys.readouterr().out.splitlines()} >= set(
        named_queries()
    )


def test_cli_cleans_up_intermediate_results(spark, source, tmp_path):
    scratch_dir = (
        Path(spark.conf.get("spark.checkpoint.dir")) / spark.sparkContext.applicationId
    )
    existing_paths = set(scratch_dir.glob("*"))
    cli.main(["analyze", source, "--output", str(tmp_path / "out")])
    assert set(scratch_dir.glob("*")) == existing_paths
    assert StoredTable(spark, str(tmp_path / "out" / "most_rated")).read().count() == 3
