"""Streaming jobs that incrementally update tables as files arrive and resume from their checkpoints."""
