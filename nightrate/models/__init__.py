"""Distributed training, persistence and inference for price models."""
