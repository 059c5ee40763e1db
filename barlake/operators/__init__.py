"""DataFrame-to-DataFrame operators.

Two rules keep them safe on skewed data. Rows are aggregated before they are shuffled, so hot keys
are reduced map-side. Windows and collected lists only span groups whose size is bounded by the
calendar, such as one ticker's current bars; a whole day or sector is aggregated and joined back
instead, which lets adaptive query execution broadcast the small side or split skewed partitions.
"""
