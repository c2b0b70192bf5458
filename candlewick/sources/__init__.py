"""Readers and writers: landed text lines, vendor exports, API payloads,
candle pages, tables, scalers and sample shards."""
