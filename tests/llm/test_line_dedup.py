import pytest
from pyspark.sql.functions import col, expr

from tallyfit.llm import queries
from tallyfit.llm.edit_distance import banded_distance
from tallyfit.llm.line_dedup import dedup_lines
from tallyfit.runtime import create_local_frame
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    add_typos,
    assign_ids,
    generate_text,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein_up_to_limit(spark, draw, limit):
    texts = [
        "".join(draw.choices("ab$😀", k=draw.choice([0, 1, 3, 9, 150])))
        for _ in range(1500)
    ]
    pairs = [
        (text, add_typos(draw, text, draw.randint(0, limit + 3), "ab$😀"))
        for text in texts
    ]
    pairs_df = create_local_frame(spark, [*pairs, (None, "a")], "a string, b string")
    expected = expr(f"if(a IS NULL, NULL, least(levenshtein(a, b), {limit + 1}))")
    actual = banded_distance(col("a"), col("b"), limit)
    assert pairs_df.where(~actual.eqNullSafe(expected)).collect() == []


@pytest.mark.parametrize(("max_edits", "min_length"), [(2, 20), (3, 1)])
def test_line_dedup_matches_brute_force(
    spark, draw, either_limits, max_edits, min_length
):
    base_lines = [
        generate_text(draw, 40, "south")[:length]
        for length in (5, 19, 21, 31, 32, 47, 49, 200)
    ]
    base_lines += [base_lines[-1]] * 4

    def generate_line():
        return draw.choice(
            [
                add_typos(draw, draw.choice(base_lines), draw.randint(0, 5)),
                base_lines[-1][:90] + generate_text(draw, 20, "east")[:40],
                generate_text(draw, 9),
                " ",
            ]
        )

    long_line = generate_text(draw, 12_000)
    texts = ["\n".join(generate_line() for _ in range(12)) for _ in range(60)]
    rows = assign_ids([*texts, *EDGE_CASE_TEXTS, long_line, f"x{long_line[1:-1]}y"])
    expected = brute_force.deduplicate_lines(rows, max_edits, min_length)
    assert sum(row[-1] for row in expected) > 25
    assert_same_rows(
        dedup_lines(documents(spark, rows), max_edits, min_length), expected
    )


def test_sample_matches_brute_force_without_python_workers(
    spark, sample, sample_texts, capsys
):
    result = queries.line_dedup(spark, sample.path)
    assert_same_rows(result, brute_force.deduplicate_lines(sample_texts))
    result.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


def test_null_and_duplicate_doc_ids(spark):
    docs = documents(
        spark, [(None, "a"), (1, "a\nb\na"), (1, "a\nb\na"), (2, "b\n\nc")]
    )
    expected = [(1, "a\nb", 3, 1, 0, "extra")] * 2 + [(2, "\nc", 2, 1, 0, "extra")]
    assert_same_rows(dedup_lines(docs, max_edits=0, carry=["a.b", "text"]), expected)


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
