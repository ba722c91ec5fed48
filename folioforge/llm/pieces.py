"""Vectorized SentencePiece BPE encoding and decoding over batches of texts.

The ``sentencepiece`` library is only used to load the model file. Executors do not need it.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from folioforge.functions.arrow import from_ragged
from folioforge.llm import batches
from folioforge.llm.merges import MergeTable

SPACE_MARK = "▁"

_CHUNK_BYTES = 2 << 20
# Encodes differently under any unsupported normalisation, whitespace rule or model type.
_PROBE_TEXT = "  The unhurried ﬁve  Ａ travellers\tpaid 1234 \U0001f9ff é "


class SentencePieceModel:
    """A BPE model with byte fallback and identity normalisation. Other models raise ValueError."""

    def __init__(
        self, model_path: str, add_begin: bool = False, add_end: bool = True
    ) -> None:
        processor = SentencePieceProcessor(model_file=model_path)
        all_ids = list(range(processor.vocab_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        self.is_control = np.array(processor.is_control(all_ids))
        self.byte_ids = np.flatnonzero(processor.is_byte(all_ids))
        reserved_ids = {
            *np.flatnonzero(self.is_control),
            *self.byte_ids,
            processor.unk_id(),
        }
        vocab = {pieces[i]: i for i in all_ids if i not in reserved_ids}
        if len(self.byte_ids) != 256 or any(
            " " in piece.lstrip(" ") for piece in vocab
        ):
            raise ValueError(
                f"{model_path} lacks byte fallback or has pieces that span words."
            )

        ranks = np.unique(
            np.negative(processor.get_score(all_ids)), return_inverse=True
        )[1].tolist()
        self.merges = MergeTable(
            (vocab[piece[:split]], vocab[piece[split:]], merged_id, ranks[merged_id])
            for piece, merged_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        char_to_id = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
        self.letters = pd.Index(list(char_to_id))
        self.letter_ids = np.array(list(char_to_id.values()))

        id_to_bytes = {i: piece.encode() for piece, i in vocab.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self.surfaces = pa.array(
            [id_to_bytes.get(i, b"") for i in all_ids], pa.large_binary()
        )
        self.opens_word = np.array([piece.startswith(" ") for piece in pieces])
        self.begin_id = processor.bos_id() if add_begin else None
        self.end_id = processor.eos_id() if add_end else None

        expected = processor.encode(_PROBE_TEXT, add_bos=add_begin, add_eos=add_end)
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                f"{model_path} is not a BPE model with identity normalisation."
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids. No piece spans words, so each distinct word is encoded once."""
        data, offsets = batches.to_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + batches.lengths_to_offsets(non_empty)

        is_word_start = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = batches.from_bytes(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)

        ids = encoded.flatten().to_numpy()
        lengths = np.diff(
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )
        for special_id, offset_slice in (
            (self.begin_id, slice(-1)),
            (self.end_id, slice(1, None)),
        ):
            if special_id is not None:
                ids = np.insert(
                    ids, batches.lengths_to_offsets(lengths)[offset_slice], special_id
                )
                lengths = lengths + 1
        return from_ragged(ids, lengths)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode token ids to text, dropping control ids and replacing invalid bytes with U+FFFD."""
        ids = id_lists.flatten().to_numpy()
        offsets = batches.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        data, id_offsets = batches.to_bytes(self.surfaces.take(ids))

        # Byte pieces combine into a character only if no control id separates them.
        is_control = self.is_control[ids]
        splits = np.union1d(offsets, np.flatnonzero(is_control))
        data, run_offsets = batches.to_bytes(
            _decode_utf8(batches.from_bytes(data, id_offsets[splits]))
        )
        text_offsets = run_offsets[np.searchsorted(splits, offsets)]

        content_indices = np.flatnonzero(np.append(~is_control, True))
        first_content = content_indices[np.searchsorted(content_indices, offsets[:-1])]
        has_prefix = first_content < offsets[1:]
        has_prefix[has_prefix] = self.opens_word[ids[first_content[has_prefix]]]
        data = np.delete(data, text_offsets[:-1][has_prefix])
        return batches.from_bytes(
            data, text_offsets - batches.lengths_to_offsets(has_prefix)
        ).cast(pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Out-of-vocabulary characters fall back to byte pieces, which never merge."""
        data, offsets = batches.to_bytes(words)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        char_indices = self.letters.get_indexer(
            batches.to_code_points(words)[0].astype(np.int64)
        )
        in_vocab = char_indices >= 0
        symbols = self.byte_ids[data]
        keep_mask = np.repeat(~in_vocab, np.diff(char_offsets))
        symbols[char_offsets[:-1][in_vocab]] = self.letter_ids[char_indices[in_vocab]]
        keep_mask[char_offsets[:-1]] = True
        ids, offsets = self.merges.merge(
            symbols[keep_mask], batches.lengths_to_offsets(keep_mask)[offsets]
        )
        return from_ragged(ids.astype(np.int32), np.diff(offsets))


def encode(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row, including duplicates.

    A null or empty text gets only the BOS and EOS ids that the model adds. Empty input gives empty
    output, and other columns are ignored regardless of their names.
    """
    ids = batches.map_texts("text", model.encode, "array<int>", _CHUNK_BYTES)
    return docs.select("doc_id", ids.alias("ids"))


def decode(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``.

    A null list is treated as empty and null ids are skipped. An out-of-vocabulary id is an error.
    """

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = batches.chunk_slices(id_lists.value_lengths().to_numpy())
        return pa.concat_arrays([model.decode(id_lists[chunk]) for chunk in chunks])

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return encoded_df.select("doc_id", decode_ids(ids).alias("text"))


def round_trip(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text.

    Edge cases are handled as in ``encode``, so a null text decodes to an empty string.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    result = batches.map_texts(
        "text", encode_and_decode, "ids array<int>, decoded string", _CHUNK_BYTES
    )
    return docs.select("doc_id", result.alias("both")).select("doc_id", "both.*")


def _decode_utf8(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])
