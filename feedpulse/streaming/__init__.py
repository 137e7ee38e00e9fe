"""Structured Streaming jobs.

Each runner starts a query with ``trigger(availableNow=True)``: it processes
whatever has arrived, in as many micro-batches as the source limits allow,
and stops.  Calling it again with the same checkpoint resumes exactly where
it stopped, which is how a scheduled or restarted loader behaves.
"""
