"""First-in-first-out replay of a store's history with stock receipts between sales.

Receipts (opening stock, then intake batches as they are received) and sales (pull-sheet
lines as they arrive) form one event sequence per store and card key. A sale takes what it
can from the stock on hand at that moment; what it cannot take is a shortfall and is never
back-ordered. With ``R`` and ``D`` the running receipt and demand totals at a sale ``k``,
the units served by all sales up to ``k`` are

    S_k = D_k + min(0, min_{j <= k} (R_j - D_j))

(unrolling ``S_k = min(S_{k-1} + d_k, R_k)``), so serving needs running sums and a running
minimum, not a loop. Served units are always the oldest received ones, so sale units at
served positions ``[S_{k-1}, S_k)`` take the receipt units at the same positions of the
receipt sequence (see :func:`cardledger.operators.fifo.served_pieces`).

The running totals are computed in two levels, as in :mod:`cardledger.operators.prefix`:
the events are range-partitioned on (key, event order) into ordered chunks, a window runs
inside each (key, chunk), and a window over the per-chunk totals (at most one row per key
and chunk) gives the offsets and the minimum carried in from earlier chunks. A card key
that dominates the data is therefore split over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.parsing import normalize_lot
from cardledger.operators.fifo import served_pieces
from cardledger.operators.prefix import kept, range_chunks

STORE_KEY = ["store_id", "product_name", "set_name", "condition"]
EVENT_ORDER = ["_t", "_kind", "_a", "_b"]

# Opening stock is older than any dated event.
OPENING_TIME = dt.datetime(1, 1, 1)


def _keyed(df: DataFrame) -> DataFrame:
    cond = None
    for c in STORE_KEY:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def receipt_events(opening_stock: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """Receipts with positive quantity: opening stock first, then intake rows when received.

    Columns: store key, ``_t`` (time), ``_kind`` 0, ``_a``/``_b`` (batch and row tie
    breaks), ``qty``, ``lot`` (normalised), ``batch_id`` and ``row_seq``.
    """
    opening = opening_stock.where(F.col("quantity") > 0).select(
        *STORE_KEY,
        F.lit(OPENING_TIME).cast("timestamp_ntz").alias("_t"),
        F.lit(0).alias("_kind"),
        F.format_string("%020d", F.col("batch_id")).alias("_a"),
        F.col("row_seq").alias("_b"),
        F.col("quantity").cast("bigint").alias("qty"),
        normalize_lot("lot").alias("lot"),
        "batch_id",
        "row_seq",
    )
    received = intake_rows.where(F.col("add_quantity") > 0).select(
        *STORE_KEY,
        F.col("received_at").cast("timestamp_ntz").alias("_t"),
        F.lit(0).alias("_kind"),
        F.format_string("%020d", F.col("batch_id")).alias("_a"),
        F.col("row_seq").alias("_b"),
        F.col("add_quantity").cast("bigint").alias("qty"),
        F.col("lot").cast("int").alias("lot"),
        "batch_id",
        "row_seq",
    )
    return _keyed(opening.unionByName(received))


def sale_events(lines: DataFrame) -> DataFrame:
    """Pull-sheet lines selling at least one unit, at their arrival time.

    Receipts sort before sales of the same instant (``_kind`` 1), lines by (file, row).
    """
    return _keyed(lines.where(F.col("units") >= 1)).select(
        *STORE_KEY,
        F.col("arrived_at").cast("timestamp_ntz").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("file_name").alias("_a"),
        F.col("row_seq").alias("_b"),
        F.col("units").cast("bigint").alias("qty"),
        "file_name",
        "row_seq",
        "run_id",
    )


def _chunked_totals(events: DataFrame) -> DataFrame:
    """Events with running receipts ``R``, demand ``D`` and running min ``M`` of (R - D) over
    sales up to and including the event (``M_prev``: strictly before), all per store and key."""
    ev = range_chunks(events, STORE_KEY + EVENT_ORDER).withColumns(
        {
            "_r": F.when(F.col("_kind") == 0, F.col("qty")).otherwise(F.lit(0)),
            "_d": F.when(F.col("_kind") == 1, F.col("qty")).otherwise(F.lit(0)),
        }
    )
    chunk = STORE_KEY + ["_chunk"]
    upto = Window.partitionBy(*chunk).orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*chunk).orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("_lr") - F.col("_ld")
    local = ev.withColumns(
        {"_lr": F.sum("_r").over(upto), "_ld": F.sum("_d").over(upto)}
    ).withColumns(
        {
            "_lmin": F.min(F.when(F.col("_kind") == 1, gap)).over(upto),
            "_lmin_prev": F.min(F.when(F.col("_kind") == 1, gap)).over(before),
        }
    )
    per_chunk = ev.groupBy(*chunk).agg(
        F.sum("_r").alias("_cr"), F.sum("_d").alias("_cd")
    )
    chunk_min = local.where(F.col("_kind") == 1).groupBy(*chunk).agg(F.min(gap).alias("_cmin"))
    chunks = per_chunk.join(chunk_min, chunk, "left")
    prior = Window.partitionBy(*STORE_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumns(
        {
            "_roff": F.coalesce(F.sum("_cr").over(prior), F.lit(0)),
            "_doff": F.coalesce(F.sum("_cd").over(prior), F.lit(0)),
        }
    )
    chunks = chunks.withColumn(
        "_pmin", F.min(F.col("_roff") - F.col("_doff") + F.col("_cmin")).over(prior)
    ).select(*chunk, "_roff", "_doff", "_pmin")
    joined = local.join(chunks, chunk)
    off = F.col("_roff") - F.col("_doff")

    def floor_min(*cols: Column) -> Column:
        return F.least(F.lit(0), *cols)

    return joined.withColumns(
        {
            "R": F.col("_roff") + F.col("_lr"),
            "D": F.col("_doff") + F.col("_ld"),
            "M": floor_min(F.col("_pmin"), off + F.col("_lmin")),
            "M_prev": floor_min(F.col("_pmin"), off + F.col("_lmin_prev")),
        }
    )


def replay_lines(lines: DataFrame, opening_stock: DataFrame, intake_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Serve lines in time order against opening stock plus receipts received before them.

    Returns ``(sales, receipts)``: sale lines with ``served_lo``/``served_hi`` (their range
    of served positions) and ``take``, and receipt rows with ``r_lo``/``r_hi`` (their range
    of received positions) and the key's final served total ``S``.
    """
    receipts = receipt_events(opening_stock, intake_rows)
    sales = sale_events(lines)
    events = receipts.unionByName(sales, allowMissingColumns=True)
    # Both outputs read the running totals; writing them once to the shared folder keeps
    # the windows from being computed twice and cuts the lineage here.
    totals = _chunked_totals(events).drop("_r", "_d", "_lr", "_ld", "_lmin", "_lmin_prev")
    totals = kept(totals, "replay")
    served_hi = F.col("D") + F.col("M")
    served_lo = F.col("D") - F.col("qty") + F.col("M_prev")
    sale_rows = totals.where(F.col("_kind") == 1).select(
        *STORE_KEY,
        "file_name",
        "row_seq",
        "run_id",
        F.col("_t").alias("sold_at"),
        F.col("qty").alias("take"),
        served_lo.cast("bigint").alias("served_lo"),
        served_hi.cast("bigint").alias("served_hi"),
    )
    final = sale_rows.groupBy(*STORE_KEY).agg(F.max("served_hi").alias("S"))
    receipt_rows = (
        totals.where(F.col("_kind") == 0)
        .select(
            *STORE_KEY,
            "batch_id",
            "row_seq",
            "lot",
            "qty",
            (F.col("R") - F.col("qty")).cast("bigint").alias("r_lo"),
            F.col("R").cast("bigint").alias("r_hi"),
        )
        .join(final, STORE_KEY, "left")
        .withColumn("S", F.coalesce("S", F.lit(0)))
    )
    return sale_rows, receipt_rows


def replay_units(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per unit demanded with the receipt it was served from, or as a shortfall.

    Lines are cut where their receipt changes before they become units, so units are never shuffled. A shortfall unit takes the lot of its line's last served
    unit, or 0 when the line got nothing.
    """
    supply = receipts.where(F.col("r_lo") < F.col("S")).select(
        *STORE_KEY, F.col("r_lo").alias("s_lo"), F.least("r_hi", "S").alias("s_hi"), "lot", F.col("batch_id").alias("receipt_batch")
    )
    pieces = served_pieces(sales, supply, "served_lo", "served_hi")
    served = F.col("served_hi") - F.col("served_lo")
    # The last piece of a line also holds its units that found no stock.
    last = F.when(F.col("_end") == F.col("served_hi"), F.col("take")).otherwise(F.col("_end") - F.col("served_lo"))
    found = pieces.select(
        *sales.columns,
        F.explode(F.sequence(F.col("_at") - F.col("served_lo") + 1, last)).alias("unit_no"),
        "_supply.lot",
        "_supply.receipt_batch",
    )
    missed = sales.where(served <= 0).select(
        "*", F.explode(F.sequence(F.lit(1).cast("bigint"), "take")).alias("unit_no"), F.lit(0).alias("lot"),
        F.lit(None).cast("bigint").alias("receipt_batch"),
    )
    short = F.col("unit_no") > served
    return found.unionByName(missed).select(
        "file_name",
        "row_seq",
        F.col("unit_no").cast("int").alias("unit_no"),
        "store_id",
        "run_id",
        "product_name",
        "set_name",
        "condition",
        "sold_at",
        F.when(short, F.coalesce("lot", F.lit(0))).otherwise(F.col("lot")).cast("int").alias("lot"),
        short.alias("shortfall"),
        F.when(~short, F.col("receipt_batch")).alias("receipt_batch"),
    )


def replay_stock(receipts: DataFrame) -> DataFrame:
    """Stock left after the replay: each receipt row with the units no sale reached."""
    left = F.col("r_hi") - F.greatest(F.col("r_lo"), F.least(F.col("r_hi"), F.col("S")))
    return receipts.select(
        *STORE_KEY, "batch_id", "row_seq", "lot", left.cast("bigint").alias("quantity")
    ).where(F.col("quantity") > 0)
