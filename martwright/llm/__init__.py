"""Operators for preparing text, web pages, vectors and chats as training data."""
