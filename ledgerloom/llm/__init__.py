"""Text preparation for language-model training: de-duplication, filtering, packing and formatting."""
