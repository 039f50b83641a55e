"""Operations that prepare text for training language models: filters, near-duplicate removal, scoring and tokenising."""
