"""Operations on text corpora: scoring, cleaning, deduplication and encoding of documents."""
