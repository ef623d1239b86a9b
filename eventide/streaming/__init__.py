"""Structured Streaming: click streams, stateful processors, keyed-process hooks and table replay."""
