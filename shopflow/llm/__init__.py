"""Preparation of training data: operators over text, vectors and chats.

Each module holds one operator as functions over DataFrames; ``jobs`` binds
them to a folder of tables. Nothing else in the library imports this package.
"""
