"""Entity resolution over noisy customer records that keeps existing identities stable."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.functions.keys import surrogate_key
from idmend.models.pair_matcher import (
    CONTACT_FIELDS,
    PairMatcher,
    extract_contact_fields,
    build_labeled_examples,
    pair_features,
    normalize_contact_details,
)
from idmend.operators.chains import root_identities
from idmend.operators.clusters import (
    MAX_SHARING_CUSTOMERS,
    customers_with_first_seen,
    assign_clusters,
    oldest_first,
)
from idmend.operators.conversions import drop_blank_customers
from idmend.operators.joins import NO_HOT_KEYS, HotKeys, lookup
from idmend.operators.timeline import valid_spans, winning_identities_on
from idmend.sources import schemas, scratch
from idmend.sources.frames import literal_frame

# A single false positive merges two entire identities, so a new link needs a score well above 0.5.
LINK_THRESHOLD = 0.8
# Splitting two ids that already share an identity requires equally strong evidence of a non-match.
KEEP_THRESHOLD = 0.2
# An id is treated as a shared account if the mismatch ratio among its own records exceeds this value.
MISMATCH_RATIO_THRESHOLD = 0.7
# Each record is compared with this many reference records of the same id, sampled by a hash of their details.
N_REFERENCE_MEMBERS = 5


class LearnedIdentities(NamedTuple):
    decisions: DataFrame
    shared_accounts: DataFrame


def _profile_fingerprint() -> Column:
    return surrogate_key(*map("details.{}".format, CONTACT_FIELDS))


def _unique_customer_id() -> Column:
    return F.when(
        F.min("customer_id") == F.max("customer_id"), F.min("customer_id")
    ).alias("customer_id")


class Profiles(NamedTuple):
    """Deduplicated contact details. The numeric `profile` key is cheap to shuffle and doesn't affect results.

    `holders` has one row per profile and `customer_id`, with the `details` and `is_alone` (no other id shares it).
    """

    details: DataFrame
    holders: DataFrame
    matcher: PairMatcher

    @classmethod
    def of(cls, details: DataFrame, matcher: PairMatcher) -> Profiles:
        valid_records = drop_blank_customers(details)
        grouped = valid_records.groupBy("details").agg(_unique_customer_id())
        profiles = scratch.stage(
            grouped.withColumn("profile", F.monotonically_increasing_id())
        )
        # Only profiles shared by multiple ids need to be joined back to their records.
        digest = F.unhex(F.replace(_profile_fingerprint(), F.lit("-"))).alias("digest")
        shared_profiles = scratch.stage(
            profiles.filter(F.col("customer_id").isNull()).select(
                digest, "profile", "details"
            )
        )
        shared_records = lookup(
            valid_records.select(digest, "customer_id"),
            shared_profiles,
            "digest",
            "inner",
        ).drop("digest")
        shared_holders = scratch.stage(shared_records.distinct()).withColumn(
            "is_alone", F.lit(False)
        )
        sole_holders = profiles.dropna(subset="customer_id").withColumn(
            "is_alone", F.lit(True)
        )
        return cls(
            profiles.select("profile", "details"),
            sole_holders.unionByName(shared_holders),
            matcher,
        )

    def ids(self, profile_col: str, customer_id_col: str) -> DataFrame:
        """Return the mapping from profiles to customer ids, using the given column names."""
        return self.holders.select("profile", "customer_id").toDF(
            profile_col, customer_id_col
        )

    def scored(self, pairs: DataFrame) -> DataFrame:
        """Add the matcher's `score` to rows with a `profile_a` and a `profile_b`."""
        joined = pairs = scratch.stage(pairs)
        for side in "ab":
            key = f"profile_{side}"
            joined = lookup(
                joined,
                self.details.toDF(key, side),
                key,
                "inner",
                hot=HotKeys.measure(pairs, key),
            )
        scores = joined.withColumns(pair_features()).select(
            *pairs.columns, self.matcher.score().alias("score")
        )
        return scratch.stage(scores)


def learn_identities(
    records: DataFrame,
    labeled_pairs: DataFrame,
    matches: DataFrame,
    day: date,
    threshold: float = LINK_THRESHOLD,
    mismatch_threshold: float = MISMATCH_RATIO_THRESHOLD,
) -> LearnedIdentities:
    """Return match updates that reconcile the identity map with `records` from `day` on, plus the shared accounts.

    Updates are emitted only for customers whose identity changes, and never for shared accounts. Earlier
    history is preserved, except that a customer who has never been mapped is backdated to its first
    record. Both tables are empty unless `labeled_pairs` has positive and negative labels to train on.
    """
    details = scratch.stage(normalize_contact_details(records))
    matcher = PairMatcher.fit(build_labeled_examples(labeled_pairs, details))
    if not matcher.weights:
        empty_updates = literal_frame(records.sparkSession, [], schemas.MATCH_UPDATES)
        return LearnedIdentities(empty_updates, empty_updates.select("customer_id"))
    all_profiles = Profiles.of(details, matcher)
    shared_accounts = scratch.stage(
        find_shared_accounts(all_profiles, mismatch_threshold)
    )
    personal_profiles = all_profiles._replace(
        holders=lookup(
            all_profiles.holders, shared_accounts, "customer_id", "left_anti"
        )
    )

    pointers = winning_identities_on(matches, day).join(
        root_identities(matches, day), "customer_id"
    )
    existing_identities = pointers.select(
        "customer_id", "og_customer_id", F.coalesce("root_id", "og_customer_id")
    )
    customers = scratch.stage(
        customers_with_first_seen(records)
        .join(shared_accounts, "customer_id", "left_anti")
        .join(
            existing_identities.toDF("customer_id", "pointer", "established"),
            "customer_id",
            "left",
        )
    )
    links = _build_links(personal_profiles, customers, shared_accounts, threshold)
    members = scratch.stage(assign_clusters(customers, links, oldest_first()))
    assignments = lookup(
        members, carry_forward_identities(members, shared_accounts), "leader"
    )

    has_history = (
        valid_spans(matches)
        .groupBy("customer_id")
        .agg(F.lit(True).alias("has_history"))
    )
    identity = F.coalesce("identity", "leader")
    effective_date = F.when(F.col("has_history"), F.lit(day)).otherwise(
        F.least(F.col("first_seen").cast("date"), F.lit(day))
    )
    decisions = (
        assignments.filter(~identity.eqNullSafe(F.col("pointer")))
        .join(has_history, "customer_id", "left")
        .select(
            F.xxhash64("customer_id", identity).alias("update_id"),
            "customer_id",
            identity.alias("og_customer_id"),
            effective_date.alias("effective_date"),
        )
    )
    return LearnedIdentities(decisions, shared_accounts)


def find_shared_accounts(
    profiles: Profiles, mismatch_threshold: float = MISMATCH_RATIO_THRESHOLD
) -> DataFrame:
    """Return ids used by multiple people, such as walk-in accounts, which would link unrelated customers.

    At least three profiles are required, since two mismatched profiles may be one person who has moved.
    """
    candidate_ids = scratch.stage(
        profiles.holders.groupBy("customer_id").count().filter(F.col("count") > 2)
    )
    candidate_profiles = scratch.stage(
        lookup(profiles.holders, candidate_ids, "customer_id", "left_semi").select(
            "customer_id", "details"
        )
    )
    samples = [
        F.min_by("details", F.xxhash64(F.lit(seed), "fingerprint"))
        for seed in range(N_REFERENCE_MEMBERS)
    ]
    reference_profiles = (
        candidate_profiles.withColumn("fingerprint", _profile_fingerprint())
        .groupBy("customer_id")
        .agg(F.array_distinct(F.array(*samples)).alias("drawn"))
        .select("customer_id", F.explode("drawn").alias("b"))
    )
    pairs = lookup(
        candidate_profiles.toDF("customer_id", "a"),
        reference_profiles,
        "customer_id",
        "inner",
        where=F.col("a") != F.col("b"),
    )
    mismatch_ratio = F.avg(
        (profiles.matcher.score() < KEEP_THRESHOLD).cast("int")
    ).alias("strangers")
    ratios = (
        pairs.withColumns(pair_features()).groupBy("customer_id").agg(mismatch_ratio)
    )
    return ratios.filter(F.col("strangers") > mismatch_threshold).select("customer_id")


def _blocking_key(*parts: Column) -> Column:
    return F.when(F.concat(*parts).isNotNull(), F.xxhash64(*parts))


def _find_ambiguous_contacts(holders: DataFrame, contacts: list[Column]) -> DataFrame:
    """Return each `contact` that is shared by too many ids (`is_placeholder`) or collides with a postal code."""
    tagged_fields = [
        *((contact, False) for contact in contacts),
        (F.col("details.postal_code"), True),
    ]
    key_structs = [
        F.struct(_blocking_key(text).alias("contact"), F.lit(is_code).alias("is_code"))
        for text, is_code in tagged_fields
    ]
    customer_contacts = holders.select(
        "customer_id", F.inline(F.array(*key_structs))
    ).dropna(subset="contact")
    # Prefilter on row counts, which shuffles no ids and leaves few contacts for the distinct count.
    candidates = scratch.stage(
        customer_contacts.groupBy("contact")
        .agg(
            F.count_if(~F.col("is_code")).alias("n_rows"),
            F.max("is_code").alias("is_code"),
        )
        .filter(
            F.col("n_rows")
            > F.when(F.col("is_code"), 0).otherwise(MAX_SHARING_CUSTOMERS)
        )
        .select("contact")
    )
    return scratch.stage(
        lookup(
            customer_contacts.filter(~F.col("is_code")),
            candidates,
            "contact",
            "left_semi",
        )
        .groupBy("contact")
        .agg(
            (F.count_distinct("customer_id") > MAX_SHARING_CUSTOMERS).alias(
                "is_placeholder"
            )
        )
    )


def generate_candidate_pairs(profiles: Profiles) -> DataFrame:
    """Return profile pairs, once per shared blocking key. A profile with multiple ids is also paired with itself.

    A blocking key is a name plus another field, or a standalone email, phone or address. A contact value
    shared by too many ids is a non-identifying placeholder and is not used as a standalone key. When a
    contact is a standalone key, its composite key with the name is skipped, as it would only duplicate pairs.
    """
    fields = extract_contact_fields("details")
    holders = profiles.holders
    name = fields["name_words"]
    postal_code = fields["postal_code"]
    initial = F.left(fields["name"], F.lit(1))
    contacts = [
        fields["email"],
        fields["phone"],
        F.substring_index(fields["street"], " ", 2),
    ]
    null_contact = F.lit(None).cast("long")
    key_pairs = [
        (_blocking_key(contact), _blocking_key(name, contact)) for contact in contacts
    ]
    key_pairs += [
        (null_contact, _blocking_key(*name_parts, postal_code))
        for name_parts in ([name], [initial, fields["family_name"]])
    ]
    exploded_keys = F.inline(
        F.array(
            *(
                F.struct(contact_key.alias("contact"), name_key.alias("named"))
                for contact_key, name_key in key_pairs
            )
        )
    )

    shared_profiles = (
        holders.filter(~F.col("is_alone"))
        .groupBy("profile", "details")
        .agg(_unique_customer_id())
    )
    distinct_profiles = (
        holders.filter("is_alone")
        .drop("is_alone")
        .unionByName(scratch.stage(shared_profiles))
    )
    flagged = lookup(
        distinct_profiles.select("profile", "customer_id", exploded_keys),
        _find_ambiguous_contacts(holders, contacts),
        "contact",
    )
    is_placeholder = F.col("is_placeholder")
    contact = F.col("contact")
    blocking_keys = F.array(
        F.when(~is_placeholder.eqNullSafe(True), contact),
        F.when(is_placeholder.isNotNull() | contact.isNull(), F.col("named")),
    )
    members = flagged.select(
        F.explode(blocking_keys).alias("key"), "profile", "customer_id"
    ).dropna(subset="key")

    ids_differ = F.coalesce(F.col("holder_a") != F.col("holder_b"), F.lit(True))
    # Rename every column on both sides so their plans match and Spark reuses one shuffle for the self-join.
    left, right = (
        members.toDF("block", f"profile_{side}", f"holder_{side}") for side in "ab"
    )
    pairs = lookup(
        left,
        right,
        "block",
        "inner",
        where=ids_differ & (F.col("profile_a") <= F.col("profile_b")),
    )
    return pairs.select("profile_a", "profile_b")


def _build_links(
    profiles: Profiles,
    customers: DataFrame,
    shared_accounts: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return new links, plus the links within existing identities that the records don't contradict.

    The two sets mostly depend on the same profile pairs, so the pairs are deduplicated and scored together.
    """
    pair_keys = ["profile_a", "profile_b"]
    existing_pairs, retained_links = _existing_identity_pairs(
        profiles, customers, shared_accounts
    )
    candidate_pairs = generate_candidate_pairs(profiles).withColumn(
        "in_block", F.lit(True)
    )
    pairs_to_score = candidate_pairs.union(
        existing_pairs.select(*pair_keys, F.lit(False))
    )
    scores = profiles.scored(
        pairs_to_score.groupBy(*pair_keys).agg(F.max("in_block").alias("in_block"))
    )
    matched_pairs = scores.filter(F.col("in_block") & (F.col("score") >= threshold))
    confirmed_pairs = lookup(
        existing_pairs,
        scores.filter(F.col("score") >= KEEP_THRESHOLD),
        pair_keys,
        "left_semi",
    )
    return (
        _find_new_links(profiles, matched_pairs)
        .union(confirmed_pairs.select("id_a", "id_b"))
        .union(retained_links)
    )


def _find_new_links(profiles: Profiles, matched_pairs: DataFrame) -> DataFrame:
    """Link each id of a matched profile to the other profile's minimum id, connecting them all transitively."""
    symmetric_pairs = matched_pairs.select("profile_a", "profile_b").union(
        matched_pairs.select("profile_b", "profile_a")
    )
    min_ids = (
        profiles.holders.groupBy("profile")
        .agg(F.min("customer_id"))
        .toDF("profile_b", "b")
    )
    targets = lookup(symmetric_pairs, min_ids, "profile_b", "inner")
    return lookup(profiles.ids("profile_a", "a"), targets, "profile_a", "inner").select(
        "a", "b"
    )


def _existing_identity_pairs(
    profiles: Profiles, customers: DataFrame, shared_accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs to score within existing identities, regardless of blocking, and the links to keep unscored.

    Each id is paired with its identity and its direct parent, and also with every other member unless
    the identity has more than `MAX_SHARING_CUSTOMERS` members. If such a large identity has no records
    of its own, there is nothing to score against, so all of its members stay linked.
    """
    mapped_customers = customers.dropna(subset="established")
    sizes = mapped_customers.groupBy("established").agg(
        (F.count("*") > MAX_SHARING_CUSTOMERS).alias("is_large")
    )
    members = scratch.stage(
        lookup(mapped_customers, sizes, "established").withColumnRenamed(
            "customer_id", "a"
        )
    )
    small_clusters = members.filter(~F.col("is_large")).select("established", "a")
    member_pairs = lookup(
        small_clusters,
        small_clusters.toDF("established", "b"),
        "established",
        "inner",
        hot=NO_HOT_KEYS,
    ).select("a", "b")
    id_pairs = member_pairs.union(
        members.select("a", F.explode(F.array("established", "pointer")))
    )
    ordered_ids = id_pairs.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    profile_pairs = pairs = scratch.stage(ordered_ids.toDF("id_a", "id_b").distinct())
    for side in "ab":
        side_profiles = profiles.ids(f"profile_{side}", f"id_{side}")
        profile_pairs = lookup(
            profile_pairs,
            side_profiles,
            f"id_{side}",
            "inner",
            hot=HotKeys.measure(pairs, f"id_{side}"),
        )
    ordered_profiles = {
        "profile_a": F.least("profile_a", "profile_b"),
        "profile_b": F.greatest("profile_a", "profile_b"),
    }

    ids_with_records = (
        customers.select("customer_id").union(shared_accounts).toDF("established")
    )
    retained_links = lookup(
        members.filter("is_large"), ids_with_records, "established", "left_anti"
    )
    return scratch.stage(
        profile_pairs.withColumns(ordered_profiles)
    ), retained_links.select("a", "established")


def carry_forward_identities(
    members: DataFrame, shared_accounts: DataFrame
) -> DataFrame:
    """Return the existing `identity` that each cluster inherits, keyed by the cluster's `leader`.

    On a split, the identity goes to the cluster containing the customer with that id, or otherwise to
    the cluster with most of its members. On a merge, the identity with the most members survives.
    Each identity is assigned to at most one cluster, and a cluster that inherits none uses its leader's id.
    """
    votes = members.groupBy(F.col("established").alias("identity"), "leader").agg(
        F.count("*").alias("n_votes"), F.lit(False).alias("is_namesake")
    )
    id_clusters = members.select("customer_id", "leader", F.lit(0), F.lit(True))
    candidates = (
        votes.union(id_clusters)
        .filter(F.col("identity") != "")
        .groupBy("identity", "leader")
        .agg(
            F.sum("n_votes").alias("n_votes"), F.max("is_namesake").alias("is_namesake")
        )
    )
    lacks_identity_id = ~F.col("is_namesake")
    votes_desc = -F.col("n_votes")
    best_cluster = F.min_by(
        F.struct("leader", "n_votes", "is_namesake"),
        F.struct(lacks_identity_id, votes_desc, "leader"),
    )
    is_not_leader = F.col("identity") != F.col("leader")
    return (
        candidates.groupBy("identity")
        .agg(best_cluster.alias("heir"))
        .select("identity", "heir.*")
        .filter(F.col("n_votes") > 0)
        .join(shared_accounts.toDF("identity"), "identity", "left_anti")
        .groupBy("leader")
        .agg(
            F.min_by(
                "identity",
                F.struct(votes_desc, lacks_identity_id, is_not_leader, "identity"),
            ).alias("identity")
        )
    )
