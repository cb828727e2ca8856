"""Query plan tests: row-wise operators need no shuffle, and filters never shuffle document text."""

import re

from kinfold.llm import fertility, queries, simhash
from kinfold.llm.corpus import read_table
from kinfold.llm.quartile_digest import compute_quartile_digests
from tests.llm.samples import tables
from tests.test_skew import plan


def test_encoding_and_digests_prune_columns_and_avoid_shuffles(spark):
    digests_df = compute_quartile_digests(
        read_table(spark, tables(), "documents").select("doc_id", "text")
    )
    for query_plan in map(plan, [queries.bpe_round_trip(spark, tables()), digests_df]):
        assert (
            "ReadSchema: struct<doc_id:bigint,text:string>" in query_plan
            and "Exchange" not in query_plan
        )


def test_filters_broadcast_small_rejection_lists(spark):
    docs_df = read_table(spark, tables(), "documents")
    for filtered_df in (
        fertility.drop_low_quality(docs_df, fertility.load_default_vocabularies()),
        simhash.drop_near_duplicates(docs_df),
    ):
        assert re.findall(r"\w*(?:Join|Exchange|Arrow)\b", plan(filtered_df)) == [
            "BroadcastHashJoin",
            "BroadcastExchange",
        ]


def test_sequence_length_filter_prunes_partitions(spark):
    query_plan = plan(queries.packed_sequences(spark, tables()).filter("length = 256"))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*= 256", query_plan)
        and "Exchange hash" not in query_plan
    )
