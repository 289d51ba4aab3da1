"""Query runners by name, for the command line and the test suite.

Every runner takes (spark, data_folder) and returns a DataFrame.
"""

from __future__ import annotations

from cardledger.plans import catalog, jobs, lists, prices, published, stored, streams

QUERIES = {
    "priced_cards": stored.priced_cards,
    "attach_prices": stored.attach_prices,
    "top_cards": stored.top_cards,
    "top_cards_sets": stored.top_cards_sets,
    "top_cards_formats": stored.top_cards_formats,
    "top_cards_sets_formats": stored.top_cards_sets_formats,
    "price_extremes": stored.price_extremes,
    "filter_sets": stored.filter_sets,
    "filter_formats": stored.filter_formats,
    "budget_cards": stored.budget_cards,
    "table_counts": stored.table_counts,
    "cards_by_set": stored.cards_by_set,
    "rarity_distribution": stored.rarity_distribution,
    "price_statistics": stored.price_statistics,
    "unpriced_cards": stored.unpriced_cards,
    "verification_report": stored.verification_report,
    "set_value": stored.set_value,
    "approx_price_quantiles": stored.approx_price_quantiles,
    "scan_list_files": lists.scan_list_files,
    "changed_files": lists.changed_files,
    "clean_list_lines": lists.clean_list_lines,
    "parse_list_entries": lists.parse_list_entries,
    "expand_quantities": lists.expand_quantities,
    "list_line_kinds": lists.list_line_kinds,
    "match_names": lists.match_names,
    "price_list": lists.price_list,
    "price_list_sets": lists.price_list_sets,
    "price_list_formats": lists.price_list_formats,
    "price_list_sets_formats": lists.price_list_sets_formats,
    "list_value_stats": lists.list_value_stats,
    "list_coverage": lists.list_coverage,
    "preview_rows": lists.preview_rows,
    "list_purchase_cost": lists.list_purchase_cost,
    "card_demand": lists.card_demand,
    "list_purchase_cost_sets_formats": lists.list_purchase_cost_sets_formats,
    "approx_distinct_list_names": lists.approx_distinct_list_names,
    "approx_top_names": lists.approx_top_names,
    "resolve_unknown_names": lists.resolve_unknown_names,
    "similar_lists": lists.similar_lists,
    "flatten_catalog": catalog.flatten_catalog,
    "validate_cards": catalog.validate_cards,
    "upsert_cards": catalog.upsert_cards,
    "card_load_counts": catalog.card_load_counts,
    "catalog_feed_validation": catalog.catalog_feed_validation,
    "catalog_changes": catalog.catalog_changes,
    "add_column": catalog.add_column,
    "export_json": catalog.export_json,
    "set_link_components": catalog.set_link_components,
    "set_release_value": catalog.set_release_value,
    "average_prices": prices.average_prices,
    "price_points": prices.price_points,
    "stamp_prices": prices.stamp_prices,
    "upsert_prices": prices.upsert_prices,
    "replace_prices": prices.replace_prices,
    "price_feed_validation": prices.price_feed_validation,
    "price_series_stats": prices.price_series_stats,
    "daily_price_index": prices.daily_price_index,
    "price_changes": prices.price_changes,
    "price_history_merge": prices.price_history_merge,
    "price_history_changes": prices.price_history_changes,
    "list_value_history": prices.list_value_history,
    "set_price_trend": prices.set_price_trend,
    "price_imputation": prices.price_imputation,
    "load_catalog": jobs.load_catalog,
    "refresh_catalog": jobs.refresh_catalog,
    "export_top": jobs.export_top,
    "export_csv": jobs.export_csv,
    "export_lists": jobs.export_lists,
    "run_sql": jobs.run_sql,
    "catalog_feed_stream": streams.catalog_feed_stream,
    "price_feed_stream": streams.price_feed_stream,
    "list_stream_values": streams.list_stream_values,
    "fresh_setup": published.fresh_setup,
    "reissued_printings": catalog.reissued_printings,
    "price_forecast": prices.price_forecast,
    "cards_played_together": lists.cards_played_together,
    "demand_trends": lists.demand_trends,
    "shopping_lists": lists.shopping_lists,
    "deck_legality": lists.deck_legality,
    "compare_shops": lists.compare_shops,
    "export_top_preview": jobs.export_top_preview,
    "legality_changes": lists.legality_changes,
    "trade_matches": lists.trade_matches,
    "missing_printings": catalog.missing_printings,
    "buildable_decks": lists.buildable_decks,
    "deck_archetypes": lists.deck_archetypes,
    "cheaper_alternatives": stored.cheaper_alternatives,
}
