"""Seven-stage comparison of tree models on a fixed train/test split."""
