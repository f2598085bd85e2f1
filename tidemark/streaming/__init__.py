"""Structured Streaming pipelines that keep the keyed tables current.

Each pipeline is one streaming query whose ``foreachBatch`` advances the keyed
tables in order.  A table is a change log (``ChangeLog``): every micro-batch
writes its changes into a folder of its own, so a retried batch overwrites
exactly what it wrote before and a replay changes nothing; the current table is
the fold of the log.
"""
