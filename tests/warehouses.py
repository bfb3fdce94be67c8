"""Helpers for building small warehouses in job tests."""

from idmend.sources.warehouse import Warehouse
from tests import helpers


def make_warehouse(
    spark,
    root_dir,
    landing=(),
    conversions=(),
    matches=(),
    log=(),
    landing_format="parquet",
):
    """Create a warehouse with the given rows and committed days of March. Tables without rows are not created."""
    warehouse = Warehouse.under(spark, str(root_dir), landing_format)
    if landing:
        warehouse.landing.append(helpers.conversions(spark, landing))
    if conversions:
        warehouse.conversions.append(helpers.conversions(spark, conversions))
    if matches:
        warehouse.matches.append(helpers.matches(spark, matches))
    for day in log:
        warehouse.log.commit([helpers.march(day)])
    return warehouse


def collect_warehouse_contents(warehouse):
    return (
        helpers.collect_multiset(warehouse.conversions.read()),
        helpers.collect_multiset(warehouse.matches.read()),
        warehouse.log.lines(),
    )


def write_landing_file(landing_dir, day, file_name, *lines):
    """Write a text file to the landing partition for the given day of March."""
    path = landing_dir / f"partition_date={helpers.march(day)}" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
