"""Structured Streaming jobs built from the batch operators.

Stream jobs read a topic (a Kafka topic, or a folder of landed topic files
with the same columns), apply the same transformations as the batch jobs and
write with a checkpoint, so a stopped job resumes where it left off.
"""
