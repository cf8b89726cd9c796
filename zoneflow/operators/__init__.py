"""DataFrame transformations: the record transformer, sales rules, totals and reports."""
