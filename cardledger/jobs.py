"""Catalog of the jobs this library runs over a folder of store tables.

Each job is a function of ``(spark, folder)`` that returns a DataFrame; ``python -m
cardledger JOB FOLDER OUTPUT`` runs one and writes its result as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardledger.plans import (
    catalog,
    fulfilment,
    intake,
    ledger,
    past_sales,
    picking,
    refunds,
    runs,
    sets,
    shipping,
    slips,
    stock_checks,
)
from cardledger.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # fulfilment
    "fulfil_orders": fulfilment.fulfil_orders,
    "closing_stock": fulfilment.closing_stock,
    "stock_shortfalls": fulfilment.stock_shortfalls,
    "run_fulfilment_summary": fulfilment.run_fulfilment_summary,
    "priced_pull_lines": fulfilment.priced_pull_lines,
    "bulk_units_sold": fulfilment.bulk_units_sold,
    "stock_name_matches": fulfilment.stock_name_matches,
    "fulfil_with_receipts": fulfilment.fulfil_with_receipts,
    "replayed_stock": fulfilment.replayed_stock,
    "sell_after_intake": fulfilment.sell_after_intake,
    # pull sheets and picking
    "scan_pull_sheets": picking.scan_pull_sheets,
    "quarantine_pull_lines": picking.quarantine_lines,
    "sorted_pull_sheets": picking.sorted_pull_sheets,
    "order_first_seen_sets": picking.order_first_seen_sets,
    # pricing exports
    "latest_price_exports": catalog.latest_price_exports,
    "reprice_catalog": catalog.reprice_catalog,
    "reprice_with_history": catalog.reprice_with_history,
    "listing_price_policies": catalog.listing_price_policies,
    "direct_listing_price": catalog.direct_listing_price,
    "floor_prices": catalog.floor_prices,
    "exclude_variants": catalog.exclude_variants,
    "set_value_summary": catalog.set_value_summary,
    "basket_value": catalog.basket_value,
    "basket_value_by_position": catalog.basket_value_by_position,
    "price_moves": catalog.price_moves,
    "listing_changes": catalog.listing_changes,
    "duplicate_price_keys": catalog.duplicate_price_keys,
    "stock_valuation": catalog.stock_valuation,
    "stock_key_repairs": stock_checks.stock_key_repairs,
    "stock_listing_audit": stock_checks.stock_listing_audit,
    "upsert_current_prices": catalog.upsert_current_prices,
    "archive_price_snapshots": catalog.archive_price_snapshots,
    # ledgers and reports
    "sales_in_period": ledger.sales_in_period,
    "revenue_by_lot": ledger.revenue_by_lot,
    "revenue_by_raw_lot": ledger.revenue_by_raw_lot,
    "sales_by_card": ledger.sales_by_card,
    "route_cash_entries": ledger.route_cash_entries,
    "monthly_cash_summary": ledger.monthly_cash_summary,
    "lot_spellings": ledger.lot_spellings,
    "stock_on_hand_by_lot": ledger.stock_on_hand_by_lot,
    "intake_value_by_lot": ledger.intake_value_by_lot,
    "lot_performance": ledger.lot_performance,
    "lot_sell_through": ledger.lot_sell_through,
    "lot_income": ledger.lot_income,
    "restock_list": ledger.restock_list,
    "stock_aging": ledger.stock_aging,
    "backfill_sale_prices": past_sales.backfill_sale_prices,
    "sales_against_market": past_sales.sales_against_market,
    # runs and shipping
    "order_cadence": runs.order_cadence,
    "weekday_order_rates": runs.weekday_order_rates,
    "orders_per_run": runs.orders_per_run,
    "run_order_reconciliation": runs.run_order_reconciliation,
    "scan_ship_exports": shipping.scan_ship_exports,
    "envelope_text": shipping.envelope_text,
    # set ranking
    "intake_by_set_rank": sets.intake_by_set_rank,
    "sets_without_rank": sets.sets_without_rank,
    # intake
    "intake_batches": intake.intake_batches,
    "merge_duplicate_scans": intake.merge_duplicate_scans,
    "drop_below_price": intake.drop_below_price,
    "intake_preview": intake.intake_preview,
    "sorter_wishlist": intake.sorter_wishlist,
    "append_intake_to_stock": intake.append_intake_to_stock,
    "mail_body_rows": intake.mail_body_rows,
    "mail_attachment_rows": intake.mail_attachment_rows,
    "intake_from_mail": intake.intake_from_mail,
    "intake_from_sorter": intake.intake_from_sorter,
    # packing slips
    "slip_items": slips.slip_items,
    "slip_rejects": slips.slip_rejects,
    "slips_to_orders": slips.slips_to_orders,
    "pick_list": slips.pick_list,
    "pick_line_text": slips.pick_line_text,
    "order_item_counts": slips.order_item_counts,
    "order_refunds": refunds.order_refunds,
    # streams
    "stream_pull_sheet_ingest": streams.stream_pull_sheet_ingest,
    "stream_fulfilment": streams.stream_fulfilment,
    "stream_mail_intake": streams.stream_mail_intake,
    "stream_price_snapshots": streams.stream_price_snapshots,
    "stream_slips_to_orders": streams.stream_slips_to_orders,
    "stream_order_cadence": streams.stream_order_cadence,
}
