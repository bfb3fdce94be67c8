"""Jobs that build, update, maintain and validate the stored identity map.

Only `apply_match_updates` modifies the map in place. The others write a new table, which can be
reviewed before consumers are switched over to it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.models.identity_map import learn_identities
from idmend.operators.clusters import discover_identities
from idmend.operators.decisions import apply_updates, is_valid_update
from idmend.operators.joins import lookup
from idmend.operators.map_audit import find_rule_violations
from idmend.operators.map_upkeep import (
    compact_map,
    flatten_map,
    find_redundant_patches,
    drop_redundant_patches,
)
from idmend.operators.master import customer_master
from idmend.plans.data_tests import DataTest
from idmend.sources import scratch
from idmend.sources.tables import Table


def _create_target_table(df: DataFrame, target: Table) -> DataFrame:
    """Create `target` from `df` and return the staged rows, including columns outside the target schema."""
    staged = scratch.stage(df)
    target.create(staged)
    return staged


def apply_match_updates(
    updates: DataFrame, matches: Table, quarantine: Table
) -> DataFrame:
    """Merge updates into the identity map and return its rows with their `action`.

    Updates missing a customer or a date are deduplicated and appended to `quarantine`.
    """
    invalid_updates = updates.filter(~is_valid_update()).distinct()
    quarantine.append(invalid_updates.join(quarantine.read(), "update_id", "left_anti"))
    merged = scratch.stage(apply_updates(matches.read(), updates))
    matches.replace(merged)
    return merged


def compact(matches: DataFrame, target: Table) -> DataFrame:
    """Write the map with its date ranges merged, and return the rows with `n_merged`."""
    return _create_target_table(compact_map(matches), target)


def flatten(matches: DataFrame, timeline: Table) -> DataFrame:
    """Write and return the map as a timeline of non-overlapping date ranges."""
    timeline.create(flatten_map(matches))
    return timeline.read()


def prune_self_matches(matches: DataFrame, target: Table) -> DataFrame:
    """Write the map without redundant repair rows, and return the removed rows with their `reason`."""
    classified_patches = scratch.stage(find_redundant_patches(matches))
    target.create(drop_redundant_patches(matches, classified_patches))
    return classified_patches.filter(F.col("reason").isNotNull()).drop("kept_key")


def validate(matches: DataFrame, quarantine: Table) -> DataTest:
    """Write map rows that violate a validation rule to `quarantine`, without modifying the map."""
    quarantine.create(find_rule_violations(matches))
    return DataTest("map rows keep the rules", quarantine.read())


def discover(records: DataFrame, target: Table) -> DataFrame:
    """Write a map built from shared emails and phone numbers, and return its rows with `n_members`."""
    return _create_target_table(discover_identities(records), target)


def relearn_identity_map(
    records: DataFrame,
    labeled_pairs: DataFrame,
    matches: DataFrame,
    effective_date: date,
    target: Table,
) -> DataFrame:
    """Write the map with a trained matcher's updates from `effective_date`, and return its rows with their `action`.

    `shared_account` flags ids that were left unchanged because their records belong to many people.
    """
    updates, shared_accounts = learn_identities(
        records, labeled_pairs, matches, effective_date
    )
    updated_map = _create_target_table(
        apply_updates(matches, scratch.stage(updates)), target
    )
    flagged = lookup(
        updated_map,
        shared_accounts.withColumn("shared_account", F.lit(True)),
        "customer_id",
    )
    return flagged.fillna({"shared_account": False})


def build_customer_master(
    records: DataFrame, matches: DataFrame, as_of_date: date, target: Table
) -> DataFrame:
    """Write and return a table with one contact record per canonical identity on `as_of_date`."""
    target.create(customer_master(records, matches, as_of_date))
    return target.read()
