"""Operators: lazy DataFrame -> DataFrame functions over sales, key/value pairs and text."""
