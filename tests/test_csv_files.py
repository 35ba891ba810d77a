"""Sales lines from CSV texts and from folders of CSV files. All rows are made up."""

import csv
import io
from decimal import Decimal

import pytest

from tillstar.plans import publish
from tillstar.plans.refresh import EmptyStagingError, load_csv_folder
from tillstar.schemas import STAGING_NAMES
from tillstar.sources.csv_text import parse_csv_texts, read_csv_folder
from tillstar.sources.landing import NoSalesFilesError


def csv_text(rows: list[dict], names: list[str] = STAGING_NAMES, end: str = "\n") -> str:
    out = io.StringIO()
    writer = csv.DictWriter(out, names, restval="", lineterminator=end)
    writer.writeheader()
    writer.writerows(rows)
    return out.getvalue()


def parse(spark, text: str) -> list:
    return parse_csv_texts(spark.createDataFrame([("a.csv", text)], "file_name string, content string")).collect()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_all_columns_in_any_header_order(spark, end):
    row = {name: str(k + 1) for k, name in enumerate(STAGING_NAMES)}
    row |= {"product_rating": "4.5", "product_description": 'a, "b"' + end + "c"}
    names = STAGING_NAMES[::-1]
    found, = parse(spark, csv_text([row], names, end))
    assert {n: str(found[n]) for n in STAGING_NAMES} | {"product_rating": "4.5"} == {
        n: f"{v}.00" if isinstance(found[n], Decimal) and n != "product_rating" else v for n, v in row.items()}


def test_empty_first_field_moves_no_value(spark):
    found, = parse(spark, csv_text([{"customer_first_name": "Ada", "sale_quantity": 2}]))
    assert (found.id, found.customer_first_name, found.sale_quantity) == (None, "Ada", 2)


def test_quote_inside_unquoted_field_opens_nothing(spark):
    text = "id,customer_first_name,store_name\n1,A\"b,S\n2,C,T\n3,D\"\"e,U\n"
    assert [(r.id, r.customer_first_name, r.store_name) for r in parse(spark, text)] == [
        (1, 'A"b', "S"), (2, "C", "T"), (3, 'D""e', "U")]


def test_numbers_must_fit_exactly(spark):
    values = ["5", "5.0", "5.00000000001", "5.00000000000000000000001", "99999999999", "x", "-3"]
    found = parse(spark, csv_text([{"id": k, "sale_quantity": v} for k, v in enumerate(values)]))
    assert [r.sale_quantity for r in found] == [5, 5, None, None, None, None, -3]


def test_folder_of_files_into_staging(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    files = {"MOCK_DATA.csv": ("\n", 1), "MOCK_DATA (1).csv": ("\r\n", -1), "mock_data+50%.csv": ("\r\n", 1), "notes.csv": ("\n", 1)}
    for k, (name, (end, step)) in enumerate(files.items()):
        rows = [{"id": i, "customer_first_name": f"{k}-{i}", "sale_quantity": quantity,
                 "product_description": "two\r\nlines"} for i, quantity in ((1, "2"), (2, "2"), (2, "2"), (2, "3"))]
        (landing / name).write_bytes(csv_text(rows, STAGING_NAMES[::step], end).encode())
    (landing / "readme.txt").write_text("not a delivery")
    _, listing = read_csv_folder(spark, str(landing))
    assert {r.file_name for r in listing.collect()} == {*files, "readme.txt"}
    for _ in range(2):  # a second load replaces the first
        load_csv_folder(spark, str(landing), root)
        staging = publish.read_published(spark, root, "staging")
        assert staging.columns == STAGING_NAMES
        assert sorted((r.id, r.customer_first_name, r.sale_quantity, r.product_description) for r in staging.collect()) == [
            (1000 * at + i, f"{k}-{i}", quantity, "two\r\nlines") for at, k in enumerate((1, 0, 2)) for i, quantity in ((1, 2), (2, 2), (2, 3))]
    report = publish.published_tables(spark, root)["staging"]
    assert (report["rows_read"], report["row_count"]) == (12, 9)


def test_folder_without_sales_keeps_the_last_load(spark, tmp_path):
    for name, error in (("notes.csv", NoSalesFilesError), ("MOCK_DATA.csv", EmptyStagingError)):
        landing = tmp_path / name[:4]
        landing.mkdir()
        (landing / name).write_text(csv_text([]))
        with pytest.raises(error):
            load_csv_folder(spark, str(landing), str(tmp_path / "out"))
    assert not publish.published_tables(spark, str(tmp_path / "out"))
    assert not [*(tmp_path / "out" / "runs").glob("*")]  # a failed run leaves nothing behind
