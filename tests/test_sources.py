from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import to_date

from kinscore.operators.extracts import valid_sales
from kinscore.operators.rfm import daily_activity
from kinscore.queries.standard import SCORING_MONTH
from kinscore.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from kinscore.sources.text import conform_types, load_receipt_dump
from kinscore.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows
from tests.warehouses import make_customer_id_rows, make_sale_row


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    with pytest.raises(
        SchemaError,
        match="stores: column store_id is string, not bigint; column region is missing",
    ):
        conform_to_schema(
            spark.sql("SELECT '1' AS store_id, 'MD' AS store_format"),
            SCHEMAS["stores"],
            "stores",
        )


def test_extra_columns_are_ignored_and_narrow_types_widened(spark):
    source_df = spark.sql(
        "SELECT 'x' AS note, 'North' AS REGION, 1S AS store_id, 'MD' AS store_format"
    )
    assert conform_to_schema(source_df, SCHEMAS["stores"], "stores").dtypes == list(
        SCHEMAS["stores"].items()
    )


def test_rejects_lossy_decimal_cast(spark):
    with pytest.raises(SchemaError, match=r"amount is decimal\(4,3\)"):
        conform_to_schema(
            spark.sql("SELECT 1.234 AS amount"), {"amount": "decimal(18,2)"}, "receipts"
        )


def test_maps_source_columns_to_declared_schema(spark):
    source_df = spark.sql("SELECT 7 AS shop_no, ' md' AS kind, 'North' AS region")
    column_mapping = {
        "stores": {"store_id": "shop_no", "store_format": "upper(trim(kind))"}
    }
    assert collect_sorted_rows(
        Warehouse(spark, lambda _: source_df, column_mapping)["stores"]
    ) == [(7, "MD", "North")]
    with pytest.raises(ValueError, match="shop_no"):
        Warehouse(spark, lambda _: source_df, {"stores": {"shop_no": "store_id"}})


def test_supports_binary_receipt_ids(spark, warehouse_of):
    warehouse = warehouse_of(
        receipt_lines=[
            make_sale_row(1, "08-20", 5, receipt_id) for receipt_id in (1, 1, 2)
        ]
    )
    column_mapping = {"receipt_lines": {"receipt_id": "unhex(md5(string(receipt_id)))"}}
    lines_df = Warehouse(spark, warehouse.__getitem__, column_mapping)["receipt_lines"]
    assert collect_sorted_rows(
        daily_activity(valid_sales(lines_df)), "lines", "receipts"
    ) == [(3, 2)]


def test_audience_accepts_table_name_or_sql(warehouse_of):
    warehouse = warehouse_of(
        audience=make_customer_id_rows(1, 1, None),
        receipts=[make_sale_row(2, "08-20", 5), make_sale_row(3, "08-20", 50)],
    )
    assert collect_sorted_rows(warehouse.audience()) == [(None,), (1,), (1,)]
    sql = "WITH big AS (SELECT * FROM receipts WHERE amount > 10) SELECT *, '{x}' AS note FROM big -- spenders"
    assert collect_sorted_rows(warehouse.audience(sql)) == [(3,)]
    warehouse.spark.range(7, 8).toDF("customer_id").createOrReplaceTempView(
        "hand_picked"
    )
    assert collect_sorted_rows(warehouse.audience("hand_picked")) == [(7,)]
    assert not warehouse.spark.catalog.tableExists("receipts")
    for source in ("stores", "SELECT store_id FROM stores"):
        with pytest.raises(SchemaError, match="customer_id is missing"):
            warehouse.audience(source)


def test_catalog_table_scan_prunes_date_partitions(spark, warehouse_of, capsys):
    receipts_df = warehouse_of(
        receipts=[make_sale_row(1, "06-20", 5), make_sale_row(2, "08-20", 7)]
    )["receipts"]
    receipts_df.withColumn("sale_date", to_date("ts")).write.partitionBy(
        "sale_date"
    ).saveAsTable("till_receipts")
    warehouse = Warehouse.from_catalog(
        spark, {"receipts": "till_receipts"}, day_column="sale_date"
    )
    sales_df = valid_sales(warehouse["receipts"], SCORING_MONTH)
    assert collect_sorted_rows(sales_df, "customer_id", "day") == [
        (2, date(2023, 8, 20))
    ]
    sales_df.explain("formatted")
    assert (
        "2023-08-14"
        in capsys.readouterr().out.partition("PartitionFilters")[2].splitlines()[0]
    )


def load_dump(spark, folder, row):
    (folder / "part.csv").write_text(
        f"ts,amount,op_type,store_id,customer_id,receipt_id,note\n{row}\n"
    )
    return collect_sorted_rows(load_receipt_dump(spark, str(folder)))


def test_csv_dump_is_cast_by_column_name(spark, tmp_path):
    loaded = load_dump(
        spark,
        tmp_path,
        '2023-09-24 23:59:59.999999,-2.50,1,,4000000007,9223372036854775807,"a,b"',
    )
    assert loaded == [
        (2**63 - 1, 4_000_000_007, None, 1, Decimal("-2.50"), -3, date(2023, 9, 24))
    ]


# These malformed rows are synthetic test data.
@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        ("2023-09-01,1.00,1,1,1,9223372036854775808,", "column receipt_id"),
        ("2023-09-01,1.00,1.5,1,1,1,", "column op_type"),
        ("2023-09-01,1.005,1,1,1,1,", "column amount"),
        ("2023-02-30,1.00,1,1,1,1,", "column ts"),
        ("2023-09-01,1.00", "MALFORMED"),
    ],
)
def test_load_fails_on_malformed_row(spark, tmp_path, row, complaint):
    with pytest.raises(Exception, match=complaint):
        load_dump(spark, tmp_path, row)


def test_casts_only_specified_columns(spark):
    cast_df = conform_types(
        spark.sql("SELECT '300' AS lines, '7' AS note"),
        {"lines": "bigint", "absent": "int"},
    )
    assert collect_sorted_rows(cast_df) == [(300, "7")]
