"""DataFrame-to-DataFrame operators: the active filter and quarantine, scoring and
top-k, and the reports over the store, the logs, staged scores and requests.
None of them reads or writes storage."""
