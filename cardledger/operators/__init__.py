"""DataFrame -> DataFrame operators: catalog, prices, lists, rankings and reports."""
