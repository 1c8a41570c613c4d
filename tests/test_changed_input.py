"""Jobs that write see the folder as it is, and typed loads refuse other layouts."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tolvane.functions.numbers import compact_number
from tolvane.plans import files
from tolvane.sources.tables import check_schema


@pytest.fixture()
def folder(tmp_path):
    return shutil.copytree(data_dir("sf0.001"), tmp_path / "shop", copy_function=shutil.copyfile)


@pytest.mark.parametrize("value, text", [
    (0.0010000000000000002, "0.0010000000000000002"), (1e-19, "0.0000000000000000001"),
    (1e21, "1000000000000000000000"), (-1.5e-7, "-0.00000015"), (12345678.9, "12345678.9")])
def test_number_text_is_exact(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(compact_number(df.x)).first()[0] == text


def test_old_extract_is_lifted(spark, folder):
    path = folder / "measurements.parquet"
    table = pq.read_table(path)
    old = table.rename_columns(["batch_number" if c == "machine_number" else c for c in table.column_names])
    pq.write_table(old.drop_columns(["date_only"]), path)
    rows = files.conform_schema(spark, str(folder))
    assert rows.where("machine_number is not null").count() == table.num_rows - table["machine_number"].null_count
    assert rows.where("date_only").count() == 0 and rows.where("date_only is null").count() == 0


def test_other_types_and_missing_columns_fail(spark, folder):
    path = folder / "products.parquet"
    table = pq.read_table(path)
    pq.write_table(table.drop_columns(["drawing_path"]), path)
    with pytest.raises(ValueError, match="products has no column drawing_path"):
        check_schema(spark, str(folder), "products")
    numbers = pa.array(range(table.num_rows), pa.int64())
    pq.write_table(table.set_column(table.column_names.index("comments"), "comments", numbers), path)
    spark.catalog.refreshByPath(str(path))
    with pytest.raises(ValueError, match="comments of table products is bigint"):
        check_schema(spark, str(folder), "products")
