"""Writers: report text, pair text, and per-partition store clients."""
