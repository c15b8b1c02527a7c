"""Preparing documents for training language models: filtering, de-duplication, tokens and chat windows."""
