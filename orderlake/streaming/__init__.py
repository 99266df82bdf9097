"""Structured Streaming jobs that keep the lake's layers up to date.

Order lines are accepted however late they arrive, so no watermark can bound the state store, which
would grow to one key per line on the executors. These streams keep their state in partitioned
tables instead, and each micro-batch reads only the partitions it could match.
"""
