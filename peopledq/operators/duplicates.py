"""People who are recorded under several person ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopledq.functions.skew import ROWS, salted_join
from peopledq.operators.graphs import connected_groups
from peopledq.operators.names import clean_names
from peopledq.operators.nino import with_nino_status
from peopledq.sources.workspace import stored

DUPLICATE_COLUMNS = ("person_id", "group_id", "group_size", "matched_by")


def shared_keys(people: DataFrame) -> DataFrame:
    """``person_id``, a ``key`` that another person has too, its ``kind``, and the ``least`` person with it.

    Keys are valid NI numbers, and cleansed first and last names with the birth date.
    A name may be shared by very many people.  Each is tied to the least of them, not to
    each other, so a key with n people gives n rows.
    """
    names = clean_names(people, ("person_id", "date_of_birth"))
    ninos = with_nino_status(people.select("person_id", "national_identifier")).where("nino_validation_status = 'VALID'")
    named = F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull(),
                   F.to_json(F.array("first_name", "last_name", F.col("date_of_birth").cast("string"))))
    held = names.select("person_id", F.lit("NAME_DOB").alias("kind"), named.alias("key")).unionByName(
        ninos.select("person_id", F.lit("NINO").alias("kind"), F.col("nino_standard").alias("key")))
    held = stored(held.where(F.col("key").isNotNull() & F.col("person_id").isNotNull()).distinct(), "person-keys")
    least = held.groupBy("key").agg(F.min("person_id").alias("least"), F.count(F.lit(1)).alias(ROWS))
    least = stored(least.where(F.col(ROWS) > 1), "shared-keys")
    return salted_join(held, least.drop(ROWS), ["key"], "inner", salt_by=["person_id"], key_counts=least)


def duplicate_people(people: DataFrame) -> DataFrame:
    """One row per person that shares a key with another, with the group that such links form.

    ``group_id`` is the smallest person id in the group, ``matched_by`` the kinds of keys
    that the person itself shares with others.
    """
    links = stored(shared_keys(people), "person-links")
    groups = stored(connected_groups(links.select(F.col("person_id").alias("a"), F.col("least").alias("b"))), "groups")
    sizes = stored(groups.groupBy("group_id").agg((F.count(F.lit(1)) + 1).alias("group_size")), "group-sizes")
    members = groups.select(F.col("node").alias("person_id"), "group_id").unionByName(sizes.select(F.col("group_id").alias("person_id"), "group_id"))
    kinds = links.groupBy("person_id").agg(F.min("kind").alias("_first"), F.max("kind").alias("_last")).select(
        "person_id", F.when(F.col("_first") == F.col("_last"), F.col("_first")).otherwise("BOTH").alias("matched_by"))
    return salted_join(members, sizes, ["group_id"], "inner", salt_by=["person_id"], key_counts=sizes.withColumnRenamed("group_size", ROWS)).join(kinds, "person_id").select(*DUPLICATE_COLUMNS)
