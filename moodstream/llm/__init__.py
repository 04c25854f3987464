"""Preparation of training text for language models: measure, clean, de-duplicate and pack documents."""

from moodstream.session import ship_with_udfs

ship_with_udfs(__name__)
