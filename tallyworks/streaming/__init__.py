"""Streaming jobs that update tables incrementally as files arrive.

Each ``stream_*`` function returns a configured writer. Pass it to ``files.run_available_now`` to process
the available data and stop, or start it with your own trigger to run continuously. No job uses a
watermark: state lives in the stored tables, so late data is never dropped.
"""
