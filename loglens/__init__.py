"""loglens: host analytics on traffic logs, built on Spark DataFrames and Structured Streaming.

Log lines look like ``host||time||client||method||path||status||bytes||agent||referer``;
only the first field, the host, carries meaning.  The package counts traffic per host,
keeps a host registry (seeded from whitelists, updated from traffic), ranks hosts,
filters logs down to unregistered hosts (exactly or through a Bloom filter) and archives
raw lines by batch, time window and host, resuming after failures without loss or double
counting.

Layout:

* ``functions``  column expressions (host extraction, splitting, tokens, globs, hashes)
* ``sources``    table, file and message readers and text/message sinks
* ``operators``  DataFrame -> DataFrame building blocks (registry, filters, ranking, audits)
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  checkpointed Structured Streaming jobs built on the same operators
"""

__version__ = "0.1.0"
