"""Detect laundering patterns in bank transfers: cash-outs, round trips and onward transfers of stolen money."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, floor_divide
from paysieve.functions.payments import account, is_fraud
from paysieve.operators.frames import explode_variants, union_all
from paysieve.operators.joins import HotKeys, doubly_salted_join, salted_join
from paysieve.operators.ordered import with_running_maxima
from paysieve.workspace import CheckpointFn, checkpoint, scratch_tables

# Amounts are bucketed into logarithmic bands slightly narrower than the range from 90% to 100% of a transfer. That
# range therefore overlaps at most three bands, and never starts and ends within the same one.
_BAND_RATIO = 1.1
_BANDS_IN_RANGE = 3

_MERGE_INTERVAL_HOPS = 8
# Tracing partitions the transfers on disk by period modulo this value, and by a hash of the sender.
_PERIOD_PARTITIONS = 32
_TRANSFERS_PER_PARTITION = 2_000_000


def filter_transfers(bank: DataFrame) -> DataFrame:
    """Return the payments of type ``TRANSFER`` between two different accounts."""
    return bank.filter(
        (F.col("pay_type") == "TRANSFER")
        & (account("name_orig") != account("name_dest"))
    )


def find_cash_out_pairs(bank: DataFrame, within_steps: int = 24) -> DataFrame:
    """Pair each transfer with its recipient's first cash-out of 90% to 100% of the amount within ``within_steps``.

    To avoid joining a transfer to all of its recipient's cash-outs, cash-outs are aggregated into cells by account,
    step and amount band. A cell's minimum and maximum amount determine whether it contains a match. Only the earliest
    matching cell in each band is then searched, so the cost stays linear even for high-volume accounts.
    """
    eligible = _filter_valid_steps(bank).filter(finite("amount") > 0)
    eligible = eligible.withColumn(
        "band", F.floor(F.log("amount") / math.log(_BAND_RATIO))
    )
    cash_outs = eligible.filter(
        (F.col("pay_type") == "CASH_OUT") & account("name_orig").isNotNull()
    ).select(F.col("name_orig").alias("account"), "band", "step", "record_id", "amount")
    matching_cells = checkpoint(
        _find_matching_cells(filter_transfers(eligible), cash_outs, within_steps)
    )
    first_match = F.col("first")
    transfer = F.col("transfer")
    return (
        _find_first_match_in_cell(matching_cells, cash_outs)
        .groupBy("account", "transfer")
        .agg(F.min("match").alias("first"))
        .select(
            transfer["record_id"].alias("transfer_id"),
            first_match["record_id"].alias("cash_out_id"),
            "account",
            transfer["amount"].alias("transfer_amount"),
            first_match["amount"].alias("cash_out_amount"),
            (first_match["step"] - transfer["step"]).cast("int").alias("delay_steps"),
            transfer["is_fraud"].alias("is_fraud"),
        )
    )


def find_round_trips(bank: DataFrame, within_steps: int = 72) -> DataFrame:
    """Find all sequences of three transfers that move money from an account through two others and back.

    Cycles are first detected among the account pairs in each time window, then expanded to chronologically valid
    steps. Transfers are joined last, so high-volume pairs add no cost unless they appear in the result.
    """
    legs = _filter_valid_steps(filter_transfers(bank)).select(
        F.struct("name_orig", "name_dest", "step").alias("link"),
        "record_id",
        is_fraud().cast("int").alias("frauds"),
    )
    leg_names = ["first", "second", "third"]
    with scratch_tables(bank.sparkSession) as checkpoint_fn:
        trips = checkpoint(
            find_temporal_cycles(legs.select("link.*"), within_steps, checkpoint_fn)
        )
    hot_links = HotKeys.sampled(legs, ["link"])
    for leg_name in leg_names:
        leg = legs.withColumnsRenamed(
            {"record_id": f"{leg_name}_id", "frauds": f"{leg_name}_frauds"}
        )
        trips = hot_links.join(leg, trips.withColumn("link", F.col(leg_name)), "inner")

    first_key, second_key, third_key = (
        F.array(F.col(leg_name)["step"], f"{leg_name}_id") for leg_name in leg_names
    )
    return trips.filter((first_key < second_key) & (second_key < third_key)).select(
        *(f"{leg_name}_id" for leg_name in leg_names),
        *(
            F.col(leg_name)["name_orig"].alias(f"account_{suffix}")
            for leg_name, suffix in zip(leg_names, "abc")
        ),
        (F.col("third.step") - F.col("first.step")).cast("int").alias("span_steps"),
        sum(F.col(f"{leg_name}_frauds") for leg_name in leg_names).alias("fraud_count"),
    )


def find_temporal_cycles(
    links: DataFrame, within_steps: int, checkpoint_fn: CheckpointFn
) -> DataFrame:
    """Find the distinct time-ordered cycles of links (sender, recipient, step) ``first``, ``second`` and ``third``.

    A round trip lies within the period of its first step and the next one. Each such window is a separate graph, with
    one edge per account pair that lists the pair's steps, so every join key includes the time window.
    """
    step = F.col("step")
    edges = checkpoint_fn(
        links.withColumn(
            "window", _explode_periods(step - within_steps - 1, step, within_steps)
        )
        .groupBy("window", "name_orig", "name_dest")
        .agg(F.collect_set("step").alias("steps"))
    )
    leg_names = ["first", "second", "third"]
    rotations = explode_variants(
        *(dict(zip(leg_names, order)) for order in ("xyz", "yzx", "zxy"))
    )
    first_step = F.col("first_step")
    second_step = F.col("second_step")
    start_steps = F.filter(
        "first.steps", lambda s: _step_to_period(s, within_steps) == F.col("window")
    )
    leg_columns = (
        F.col(leg_name)
        .dropFields("steps")
        .withField("step", F.col(f"{leg_name}_step"))
        .alias(leg_name)
        for leg_name in leg_names
    )
    return (
        _find_three_cycles(edges, checkpoint_fn)
        .select("window", rotations)
        .withColumn("first_step", F.explode(start_steps))
        .withColumn(
            "deadline",
            F.array_max(
                F.filter("third.steps", lambda s: s <= first_step + within_steps)
            ),
        )
        .withColumn(
            "second_step",
            F.explode(
                F.filter(
                    "second.steps", lambda s: s.between(first_step, F.col("deadline"))
                )
            ),
        )
        .withColumn(
            "third_step",
            F.explode(
                F.filter(
                    "third.steps", lambda s: s.between(second_step, F.col("deadline"))
                )
            ),
        )
        .select(*leg_columns)
    )


def trace_fraud_money(bank: DataFrame, within_steps: int = 24) -> DataFrame:
    """Return fraudulent transfers and all downstream transfers, with the minimum ``hops`` and the originating fraud.

    A transfer is downstream of another if its sender received that one at most ``within_steps`` earlier. The
    breadth-first search runs until it reaches no new transfers. Each hop aggregates incoming transfers to one row per
    account and period to avoid a many-to-many join with outgoing transfers, and reads only the partitions for those
    accounts and periods.
    """
    transfers = _filter_valid_steps(filter_transfers(bank))
    columns = ["record_id", "name_orig", "name_dest", "step"]

    def get_origin_if_in_window(arrival: Column) -> Column:
        return F.when(
            (F.col("step") - arrival["step"]).between(0, within_steps),
            arrival["origin_id"],
        )

    num_buckets = (
        transfers.count() // (_PERIOD_PARTITIONS * _TRANSFERS_PER_PARTITION) + 1
    )
    partition_id = F.pmod("period", F.lit(_PERIOD_PARTITIONS)) * num_buckets + F.pmod(
        F.xxhash64("name_orig"), F.lit(num_buckets)
    )
    with scratch_tables(bank.sparkSession) as checkpoint_fn:
        candidates = transfers.filter(~is_fraud()).select(
            *columns, _step_to_period(F.col("step"), within_steps).alias("period")
        )
        candidates = checkpoint_fn(
            candidates.withColumn("folder", partition_id).hint("rebalance", "folder"),
            "folder",
        )
        hot_senders = HotKeys.sampled(candidates, ["name_orig", "period"])
        frauds = transfers.filter(is_fraud()).select(
            *columns, F.col("record_id").alias("origin_id"), F.lit(0).alias("hops")
        )
        compacted, frontiers = [], [checkpoint_fn(frauds)]
        for hops in itertools.count(1):
            arrivals = _explode_arrivals(frontiers[-1], within_steps)
            if not (
                partition_ids := arrivals.agg(F.collect_set(partition_id)).first()[0]
            ):
                break
            next_frontier = checkpoint_fn(
                hot_senders.join(
                    candidates.filter(F.col("folder").isin(partition_ids)),
                    _group_arrivals_by_sender(arrivals),
                    "inner",
                )
                .select(
                    *columns,
                    F.array_min(F.transform("arrivals", get_origin_if_in_window)).alias(
                        "origin_id"
                    ),
                )
                .filter(F.col("origin_id").isNotNull())
                .join(union_all(compacted + frontiers), "record_id", "anti")
                .withColumn("hops", F.lit(hops))
            )
            if len(frontiers) == _MERGE_INTERVAL_HOPS:
                compacted, frontiers = [
                    checkpoint_fn(union_all(compacted + frontiers))
                ], []
            frontiers.append(next_frontier)
        traced = union_all(compacted + frontiers)
        return checkpoint(
            traced.select("record_id", "name_orig", "name_dest", "hops", "origin_id")
        )


def _filter_valid_steps(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("step").isNotNull()).withColumn(
        "step", F.col("step").cast("bigint")
    )


def _step_to_period(step: Column, within_steps: int) -> Column:
    """Bucket steps into periods, so that steps at most ``within_steps`` apart fall in the same or adjacent periods."""
    return floor_divide(step, within_steps + 1)


def _explode_periods(
    first_step: Column, last_step: Column, within_steps: int
) -> Column:
    return F.explode(
        F.sequence(
            _step_to_period(first_step, within_steps),
            _step_to_period(last_step, within_steps),
        )
    )


def _find_matching_cells(
    transfers: DataFrame, cash_outs: DataFrame, within_steps: int
) -> DataFrame:
    """Find the earliest step at which the recipient has a matching cash-out, per transfer and amount band."""
    step, transfer = F.col("step"), F.col("transfer")
    cells = (
        cash_outs.groupBy("account", "band", "step")
        .agg(F.min("amount").alias("least"), F.max("amount").alias("greatest"))
        .withColumn("period", _explode_periods(step - within_steps, step, within_steps))
    )
    probes = transfers.withColumn(
        "bands_down", F.explode(F.lit(list(range(_BANDS_IN_RANGE))))
    ).select(
        F.col("name_dest").alias("account"),
        (F.col("band") - F.col("bands_down")).alias("band"),
        _step_to_period(step, within_steps).alias("period"),
        (F.col("bands_down") == 0).alias("is_top_band"),
        F.struct("record_id", "step", "amount", "is_fraud").alias("transfer"),
    )
    in_time_window = (step - transfer["step"]).between(0, within_steps)
    in_amount_range = (F.col("least") <= transfer["amount"]) & (
        F.col("greatest") * 10 >= transfer["amount"] * 9
    )
    return (
        salted_join(probes, cells, ["account", "band", "period"], "inner")
        .filter(in_time_window & in_amount_range)
        .groupBy("account", "band", "is_top_band", "transfer")
        .agg(F.min(step).alias("step"))
    )


def _find_first_match_in_cell(
    matching_cells: DataFrame, cash_outs: DataFrame
) -> DataFrame:
    """Find the matching cash-out with the lowest id for each transfer and cell.

    Within a band, only one bound of the amount range can exclude a cash-out. When rows are sorted toward that bound,
    the matches are exactly the cash-outs that precede the transfer, so a running maximum over the bitwise-inverted ids
    finds the lowest matching id.
    """
    cell_keys = ["account", "band", "step"]
    is_top_band = F.col("is_top_band")
    amount = F.col("amount")
    transfer_amount = F.col("transfer")["amount"]
    candidates = salted_join(
        cash_outs,
        matching_cells.select(*cell_keys, is_top_band).distinct(),
        cell_keys,
        "inner",
    ).withColumns(
        {
            "reach": F.when(is_top_band, amount).otherwise(amount * -10),
            "is_search": F.lit(False),
            "offer": F.struct(
                F.bitwise_not("record_id").alias("precedence"), "record_id", "amount"
            ),
        }
    )
    probes = matching_cells.withColumns(
        {
            "reach": F.when(is_top_band, transfer_amount).otherwise(
                transfer_amount * -9
            ),
            "is_search": F.lit(True),
            "record_id": F.col("transfer")["record_id"],
        }
    )
    combined = checkpoint(union_all([candidates, probes]))
    best_candidate = F.col("offer_before")
    match = F.struct(
        "step",
        best_candidate["record_id"].alias("record_id"),
        best_candidate["amount"].alias("amount"),
    )
    running_maxima = with_running_maxima(
        combined,
        [*cell_keys, "is_top_band"],
        ["reach", "is_search", "record_id"],
        ["offer"],
    )
    return running_maxima.filter("is_search").select(
        "account", "transfer", match.alias("match")
    )


def _find_three_cycles(edges: DataFrame, checkpoint_fn: CheckpointFn) -> DataFrame:
    """Return each directed cycle of three edges ``x``, ``y``, ``z`` exactly once per ``window``.

    Each cycle is enumerated only from its lowest-degree account, the one between ``x`` and ``y``. An account has few
    neighbours of higher degree, so this avoids a quadratic self-join of a hub's edges.
    """
    endpoints = explode_variants(
        {"name": "name_orig", "sends": F.lit(True)},
        {"name": "name_dest", "sends": F.lit(False)},
    )
    degree_ranks = checkpoint_fn(
        edges.select("window", endpoints)
        .groupBy("window", "name")
        .agg(
            F.count("*").alias("degree"),
            (F.min("sends") != F.max("sends")).alias("sends_and_receives"),
        )
        .filter("sends_and_receives")
        .select("window", "name", F.struct("degree", "name").alias("standing"))
    )
    ranked_edges = edges
    for endpoint in ("name_orig", "name_dest"):
        endpoint_ranks = degree_ranks.toDF("window", endpoint, f"{endpoint}_standing")
        ranked_edges = HotKeys.sampled(edges, ["window", endpoint]).join(
            ranked_edges, endpoint_ranks, "inner"
        )
    is_rank_ascending = (
        F.col("name_orig_standing") < F.col("name_dest_standing")
    ).alias("uphill")
    ranked_edges = checkpoint_fn(ranked_edges.select(*edges.columns, is_rank_ascending))

    def alias_edge_columns(
        df: DataFrame, sender_alias: str, recipient_alias: str, edge_alias: str
    ) -> DataFrame:
        edge_struct = F.struct("name_orig", "name_dest", "steps")
        return df.select("window", "name_orig", "name_dest", edge_struct).toDF(
            "window", sender_alias, recipient_alias, edge_alias
        )

    in_edges = alias_edge_columns(
        ranked_edges.filter(~F.col("uphill")), "start", "middle", "x"
    )
    out_edges = alias_edge_columns(ranked_edges.filter("uphill"), "middle", "end", "y")
    wedges = checkpoint_fn(
        doubly_salted_join(in_edges, out_edges, ["window", "middle"]).filter(
            F.col("start") != F.col("end")
        )
    )
    return salted_join(
        wedges,
        alias_edge_columns(ranked_edges, "end", "start", "z"),
        ["window", "end", "start"],
        "inner",
    )


def _explode_arrivals(frontier: DataFrame, within_steps: int) -> DataFrame:
    """Emit each traced transfer once per period in which it can be spent, keyed by its recipient as the next sender."""
    periods = _explode_periods(
        F.col("step"), F.col("step") + within_steps, within_steps
    )
    return frontier.select(
        F.col("name_dest").alias("name_orig"),
        "step",
        "origin_id",
        periods.alias("period"),
    )


def _group_arrivals_by_sender(arrivals: DataFrame) -> DataFrame:
    """Collect the arrival steps per sender and period, each with its minimum ``origin_id``.

    Each list holds at most two periods' worth of steps.
    """
    return (
        arrivals.groupBy("name_orig", "period", "step")
        .agg(F.min("origin_id").alias("origin_id"))
        .groupBy("name_orig", "period")
        .agg(F.collect_list(F.struct("step", "origin_id")).alias("arrivals"))
    )
