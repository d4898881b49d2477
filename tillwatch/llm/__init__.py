"""Text corpus preparation for language model training: filtering, scoring, deduplication and sequence packing.

Document operators read `doc_id` and `text` and ignore all other columns, whatever their names. Operators that
accept `carry` pass the listed columns through in a single `carried` struct to avoid collisions with output columns.
Unless documented otherwise, each returns one row per input row, and an empty result for empty input. Documents are
never split, so each text must fit in a task's memory.
"""
