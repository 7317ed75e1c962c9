"""DataFrame -> DataFrame operators.

bands       Bollinger bands, moving averages, series positions
sequence    skew-safe positions and chunked trailing windows
records     JSON payloads to typed records, validation and rejects
upsert      last-write-wins upserts into keyed tables
offsets     offset ranges, saved positions, resume, replay, lag
documents   compressed loan documents: decode, route, flatten, infer
sizing      size-checked broadcasts
"""
