"""Text preparation for language-model training data: classify, deduplicate, mix, pack and format."""
