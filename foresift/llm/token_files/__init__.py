"""Compressed binary files of token ids."""

from foresift.llm.token_files.shards import read_token_files, write_token_files

__all__ = ["read_token_files", "write_token_files"]
