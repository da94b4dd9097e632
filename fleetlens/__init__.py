"""fleetlens: Spark jobs for database-fleet operations data.

The package turns catalog snapshots, extended-event files, performance
counters, inventory probes and wiki listings collected from many servers
into DataFrames that answer operational questions for the whole fleet in
one job: who can write to what, who logged in, how full every transaction
log is, how to copy a large keyed table in restartable batches, what runs
where, and which wiki pages an incremental export must refresh.

Layout:

* ``fleetlens.sources``   - table readers, scans and sinks
* ``fleetlens.functions`` - reusable Column expressions
* ``fleetlens.operators`` - DataFrame -> DataFrame building blocks
* ``fleetlens.plans``     - end-to-end jobs over a folder of tables
* ``fleetlens.streaming`` - Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
