"""Writers: keyed idempotent appends, the document store, archives and quarantine."""
