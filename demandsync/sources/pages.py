"""Parse stored pages of the caterer's listings into products, orders, lines and calendar entries.

A page is readable if its body is one complete JSON object with a `results` array. Any other page
yields no items and is reported with a reason. Array order is significant, so each nesting level
keeps its 1-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.functions.amounts import coalesce_zero, parse_amount
from demandsync.functions.dates import parse_calendar_time, parse_delivery_date
from demandsync.functions.json_text import parse_object, build_struct
from demandsync.schemas import AMOUNT_SUM_TYPE, PAGE_POSITION_COLUMNS
from demandsync.sources.tables import read_table


def repartition_pages(pages: DataFrame) -> DataFrame:
    """Repartition pages across all cores if the scan produced too few partitions.

    JSON compresses so well that a few megabytes of Parquet can take one core a long time to parse.
    """
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(parallelism, "page_no")
        if pages.rdd.getNumPartitions() < parallelism
        else pages
    )


def read_pages(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a page table, partitioned for parallel parsing."""
    return repartition_pages(read_table(spark, source, name))


def parse_pages(pages: DataFrame, item_fields: str = "id bigint") -> DataFrame:
    """Parse `body` into `results` and `next`. Only unreadable pages have `reason` and `body`."""
    page = parse_object(
        F.col("body"), f"results array<struct<{item_fields}>>, next string"
    )
    is_unreadable = F.col("page.results").isNull()
    reason = (
        F.when(F.col("page").isNotNull(), "no_results")
        .when(F.col("body").rlike(r"[^ \t\r\n]"), "not_json")
        .otherwise("empty")
    )
    # Use a generator so the JSON is parsed once; a projection would be inlined into every filter.
    return pages.select("*", F.explode(F.array(page)).alias("page")).select(
        *(name for name in pages.columns if name != "body"),
        "page.results",
        "page.next",
        F.when(is_unreadable, reason).alias("reason"),
        F.when(is_unreadable, F.col("body")).alias("body"),
    )


def find_unreadable(name: str, parsed: DataFrame) -> DataFrame:
    """Return the unreadable pages with their raw bodies, tagged with the source table `name`."""
    customer_id = (
        F.col("customer_id") if "customer_id" in parsed.columns else F.lit(None)
    )
    return parsed.filter(F.col("reason").isNotNull()).select(
        F.lit(name).alias("source"),
        "page_no",
        customer_id.cast("bigint").alias("customer_id"),
        "reason",
        coalesce_zero(F.length("body")).alias("body_length"),
        "body",
    )


def explode_with_position(
    df: DataFrame,
    array_col: Column | str,
    position_col: str,
    name: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    A null or empty array yields no rows, or one row of nulls if `keep_empty` is set.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = df.select("*", explode(array_col).alias(position_col, name))
    return exploded.withColumn(position_col, F.col(position_col) + 1)


def scan_product_pages(parsed: DataFrame) -> DataFrame:
    """Return one row per listed product, including duplicate ids."""
    return explode_with_position(parsed, "results", "item_pos", "item").select(
        *PAGE_POSITION_COLUMNS,
        F.col("item.id").alias("product_id"),
        F.col("item.name").alias("product_name"),
    )


def scan_order_documents(
    parsed: DataFrame, keep_empty_pages: bool = False
) -> DataFrame:
    """Return one row per listed order, including duplicate and deleted orders.

    `lines` and `resources` stay nested. They come from a single page, which bounds their size.
    `keep_empty_pages` adds a row for each page without orders, and keeps `reason` and `body`.
    """
    item = F.col("item")
    order_columns = {
        "order_id": item["id"],
        "ref": item["ref"],
        "deleted": F.coalesce(item["deleted"], F.lit(False)),
        "delivery_date": parse_delivery_date(item["delivery_date"]),
        "line_count": coalesce_zero(F.array_size(item["lines"])),
        "resource_id": F.get(item["calendar_event_resources"], 0)["id"],
        "lines": item["lines"],
        "resources": item["calendar_event_resources"],
    }
    items = explode_with_position(
        parsed, "results", "item_pos", "item", keep_empty_pages
    )
    orders = items.withColumns(order_columns).drop("results", "next", "item")
    return orders if keep_empty_pages else orders.drop("reason", "body")


def scan_order_lines(orders: DataFrame, *leading_columns: str) -> DataFrame:
    """Return one row per order line, with typed amounts. Unparseable amounts become null.

    `leading_columns` may include any order column, as well as `line_pos`.
    """
    line = F.col("line")
    return explode_with_position(orders, "lines", "line_pos", "line").select(
        *leading_columns,
        line["id"].alias("line_id"),
        "line.product_id",
        "line.line_text",
        parse_amount(line["qty"]).alias("qty"),
        parse_amount(line["unit_sales_price"]).alias("unit_sales_price"),
        parse_amount(line["unit_cost_price"]).alias("unit_cost_price"),
        "line.discount_per",
    )


def stored_quantity() -> Column:
    """Sum the parseable quantities in an order's `lines`, returning 0 if there are none."""
    zero = F.lit(0).cast(AMOUNT_SUM_TYPE)

    def add_quantity(acc: Column, line: Column) -> Column:
        return (acc + coalesce_zero(parse_amount(line["qty"]))).cast(AMOUNT_SUM_TYPE)

    return F.coalesce(F.aggregate("lines", zero, add_quantity), zero)


def _parse_calendar_entry(
    entry: Column, resource_id: Column, guests: Column, hide: Column
) -> Column:
    return build_struct(
        resource_id=resource_id,
        title=entry["title"],
        starts_at=parse_calendar_time(entry["start_datetime"]),
        ends_at=parse_calendar_time(entry["end_datetime"]),
        guests=guests.cast("int"),
        hide=hide.cast("boolean"),
    )


def parse_calendar_resources() -> Column:
    """Parse an order's `resources` into an array of typed calendar entries."""
    return F.transform(
        "resources",
        lambda entry: _parse_calendar_entry(
            entry, entry["id"], entry["guests"], F.lit(None)
        ),
    )


def calendar_items(line: Column) -> Column:
    """Parse a line's items from both spellings of the key into one array of calendar entries."""
    items = F.concat(
        F.coalesce(line["calendar_event_resource_items"], F.array()),
        F.coalesce(line["calender_event_resource_items"], F.array()),
    )

    def parse_item(item: Column) -> Column:
        hide = F.coalesce(item["hide"], F.lit(False))
        return _parse_calendar_entry(
            item, item["calendar_event_resource_id"], F.lit(None), hide
        )

    return F.transform(items, parse_item)


def scan_calendar_entries(orders: DataFrame) -> DataFrame:
    """Return one row per calendar resource (`line_pos` 0) and per calendar item of each order."""
    item_arrays = F.coalesce(F.transform("lines", calendar_items), F.array())
    entry_arrays = F.concat(F.array(parse_calendar_resources()), item_arrays)
    exploded = orders.select(
        "*", F.posexplode(entry_arrays).alias("line_pos", "entries")
    )
    return explode_with_position(exploded, "entries", "entry_pos", "entry").select(
        *PAGE_POSITION_COLUMNS,
        "line_pos",
        "entry_pos",
        F.when(F.col("line_pos") == 0, "resource").otherwise("item").alias("kind"),
        "customer_id",
        "order_id",
        "entry.*",
    )
