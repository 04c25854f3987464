"""DataFrame operators: lexicon loading, scoring, contracts, dedupe and feeds."""
