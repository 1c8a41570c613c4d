"""Structured Streaming versions of intake and inspection.

Each stream is consumed with ``availableNow`` triggers and a checkpoint in
the shared work folder, so a stop and restart neither repeats nor loses
input. Stateful logic runs in ``foreachBatch`` with the batch operators:
every micro-batch reads the state snapshot its predecessor wrote, writes its
outputs and its own state under its batch id, and skips work already
completed for that id.
"""
