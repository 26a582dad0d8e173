"""Preparing training text for language models: deduplication, extraction, filtering, mixing, tokens.

Every operator takes and returns DataFrames. Work that Spark's own functions cannot express
runs in Arrow batches inside tasks, with numpy over the UTF-8 bytes of many texts at once.
"""
