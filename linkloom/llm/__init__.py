"""Operators that prepare a text corpus for training language models. No other package imports this one."""
