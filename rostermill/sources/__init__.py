"""Data I/O: input tables, the output store, feed loading, exports and JDBC."""
