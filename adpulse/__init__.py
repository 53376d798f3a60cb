"""adpulse: mobile advertising log analytics as PySpark DataFrame jobs.

Packages: ``schema`` (log layout and code tables), ``functions`` (Column
expressions), ``sources`` (readers), ``operators`` (table-in/table-out
transformations), ``sinks`` (writers), ``plans`` (end-to-end jobs over a data
folder) and ``streaming`` (restartable Structured Streaming jobs).
"""

__version__ = "0.1.0"
