import csv

from tallyfit.sources.csv_tables import csv_cells, load_csv_files
from tests.support import assert_same_rows, write_text


def test_merges_files_by_header_and_infers_schema_from_all_values(spark, tmp_path):
    input_dir = tmp_path / "new files"
    (input_dir / "more").mkdir(parents=True)
    lines = [
        "",
        'id, size ,"note, long",,id,ID,NA',
        '1,2," a ""b"" ",x,9,7,,surplus',
        "",
        "2",
        " ",
    ]
    write_text(input_dir / "a+b c.csv", lines)
    write_text(
        input_dir / "more/b.csv", ['"note, long",size,record_no,id', '"",2.5,NA,"3"']
    )
    write_text(input_dir / "only header.csv", ["id"])

    df = load_csv_files(spark, str(input_dir))
    assert df.dtypes[2:] == [
        ("ID", "int"),
        ("NA", "string"),
        ("id_", "string"),
        ("note, long", "string"),
        ("record_no_", "string"),
        ("size", "double"),
    ]
    assert_same_rows(
        df,
        [
            ("a+b c.csv", 1, 7, None, "1", ' a "b" ', None, 2.0),
            ("a+b c.csv", 2, None, None, "2", None, None, None),
            ("a+b c.csv", 3, None, None, " ", None, None, None),
            ("more/b.csv", 1, None, None, "3", None, None, 2.5),
        ],
    )
    cells_df = (
        csv_cells(spark, str(input_dir))
        .where("file_name = 'more/b.csv'")
        .drop("file_name")
    )
    assert_same_rows(
        cells_df,
        [
            (1, "id", "string", None, "3"),
            (1, "note, long", "string", None, None),
            (1, "record_no", "empty", None, None),
            (1, "size", "double", 2.5, None),
        ],
    )


def test_records_are_independent_of_column_order_across_input_splits(
    spark, large_plans, tmp_path
):
    rows = [["place", "text"], *([n, f"line, {n}"] for n in range(1, 4_000))]
    for name, step in (("straight", 1), ("reversed", -1)):
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows(row[::step] for row in rows)
        expected = [(name, record_no, record_no, text) for record_no, text in rows[1:]]
        assert_same_rows(load_csv_files(spark, str(tmp_path / name)), expected)


def test_blank_input_returns_no_records(spark, tmp_path):
    write_text(tmp_path / "empty.csv", [""])
    assert csv_cells(spark, str(tmp_path)).collect() == []
