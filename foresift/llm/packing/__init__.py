"""Pack documents into fixed-length training sequences, keeping similar documents adjacent."""

from foresift.llm.packing.sequences import assemble_sequences, pack_documents

__all__ = ["assemble_sequences", "pack_documents"]
