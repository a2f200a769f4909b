"""Continuous and incremental versions of the ingest jobs.

Every update is a merge that keeps, per record key, the delivery with the
greatest ``(landed_at, body)``.  That merge is associative, commutative and
idempotent, so any split of the input into batches, any order of batches and
any replay after a stop give the same tables.  Only the partitions (days) a
batch touches are rewritten.
"""
