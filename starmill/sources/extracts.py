"""The warehouse's source tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

# Source tables by name: extracts on disk, loaded seeds, typed raw tables or any mix of them.
Sources = Mapping[str, DataFrame]

_PACKED_FILES_SCHEMA = "file_path string, file_bytes binary, modified_at timestamp_ntz"

SCHEMAS = {
    "salesorderdetail": """
        salesorderdetailid bigint, salesorderid bigint, orderqty smallint, unitprice decimal(19,4),
        specialofferid bigint, modifieddate timestamp_ntz, rowguid string, productid bigint,
        unitpricediscount decimal(19,4), qualityscore int""",
    "salesorderheader": """
        salesorderid bigint, shipmethodid bigint, billtoaddressid bigint, modifieddate timestamp_ntz, rowguid string,
        taxamt decimal(19,4), shiptoaddressid bigint, onlineorderflag boolean, territoryid bigint, status smallint,
        orderdate timestamp_ntz, creditcardapprovalcode string, subtotal decimal(19,4), creditcardid bigint,
        currencyrateid bigint, revisionnumber smallint, freight decimal(19,4), duedate timestamp_ntz,
        totaldue decimal(19,4), customerid bigint, salespersonid bigint, shipdate timestamp_ntz,
        accountnumber string""",
    "product": """
        productid bigint, name string, safetystocklevel smallint, finishedgoodsflag boolean, class string,
        makeflag boolean, productnumber string, reorderpoint smallint, modifieddate timestamp_ntz, rowguid string,
        productmodelid bigint, weightunitmeasurecode string, standardcost decimal(19,4), productsubcategoryid bigint,
        listprice decimal(19,4), daystomanufacture int, productline string, color string,
        sellstartdate timestamp_ntz, weight decimal(19,4)""",
    "address": """
        addressid bigint, stateprovinceid bigint, city string, addressline2 string, modifieddate timestamp_ntz,
        rowguid string, postalcode string, spatiallocation string, addressline1 string""",
    "salescustomer": "customerid bigint, personid bigint, storeid bigint, territoryid bigint",
    "person": """
        businessentityid bigint, title string, firstname string, middlename string, lastname string,
        namestyle boolean, suffix string, modifieddate timestamp_ntz, rowguid string, emailpromotion int""",
    "store": "businessentityid bigint, storename string, salespersonid bigint, modifieddate timestamp_ntz",
    "creditcard": """
        creditcardid bigint, cardtype string, expyear smallint, modifieddate timestamp_ltz, expmonth smallint,
        cardnumber string""",
    "code_lists": "id bigint, list_name string, parent_id bigint, code string, name string, modifieddate timestamp_ntz",
    "rating_records": """
        batch_id string, run_date string, file_name string, record_no bigint,
        userid string, movieid string, rating string, ts string""",
    "weather_payloads": "fetch_id bigint, fetched_at timestamp_ntz, payload string",
    "lake_files": _PACKED_FILES_SCHEMA,
    "inbox_files": _PACKED_FILES_SCHEMA,
    "restated_files": _PACKED_FILES_SCHEMA,
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/NAME.parquet`. The explicit schema avoids a Spark job to infer it from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class Extracts(Sources):
    """Mapping of the source tables in a directory, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_extract(self._spark, self._data_dir, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
