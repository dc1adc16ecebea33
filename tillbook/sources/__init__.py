"""Readers for exports, saved ERP responses and image folders; writers for stored tables and output files."""
