"""Operators for preparing language-model training data: tokenizing, filtering, deduplicating,
mixing and searching documents, pages and embeddings at corpus scale."""
