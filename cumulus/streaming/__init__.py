"""Structured Streaming jobs over the raw hit topic.

Every transform here also accepts a batch DataFrame, so a batch run over the
same rows can check the streaming result.
"""
