"""Text-corpus operators: language, duplicates, quality, secrets, tokens, mixing."""
