"""Table sources and sinks: declared schemas, exports, text files and the warehouse."""
