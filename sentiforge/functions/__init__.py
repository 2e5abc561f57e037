"""Column expressions: tokenizers, stop words, stemming, hashing and splits."""
