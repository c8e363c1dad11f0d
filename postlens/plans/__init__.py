"""Batch jobs. Each composes operators and writes its outputs under a storage root.

Jobs are safe to rerun after an interruption: outputs are replaced only once the new ones are complete.
"""
