"""Measure per-message compression with a codec initialized once per task."""

import zlib

import zstandard
from pyspark.sql import DataFrame, SparkSession

from weirline.datasets import MESSAGE_ID, PRODUCT_MESSAGES
from weirline.operators.user_code import map_with_setup

# Text common to nearly all product events. Short messages compress poorly without a dictionary.
COMPRESSION_DICTIONARY = (
    b'{"brandId":,"brandName":"","categoryId":,"code":"","id":,"imageUrl":"https://","name":"",'
    b'"price":,"shopId":,"shopName":"","status":,"tags":[],"type":}'
)


class Codec:
    """A Zstandard compressor and decompressor that share a preset dictionary."""

    def __init__(self):
        dictionary = zstandard.ZstdCompressionDict(
            COMPRESSION_DICTIONARY, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._packer = zstandard.ZstdCompressor(dict_data=dictionary)
        self._unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)

    def measure(self, message: tuple) -> tuple:
        """Return the message ID with the value's raw size, compressed size and round-trip checksum."""
        *message_id, value = message
        if value is None:
            return *message_id, None, None, None
        compressed = self._packer.compress(value)
        return (
            *message_id,
            len(value),
            len(compressed),
            zlib.adler32(self._unpacker.decompress(compressed)),
        )

    def release(self) -> None:
        """Free the native buffers now, as the Python worker outlives the task."""
        del self._packer, self._unpacker


def measure_compression(messages: DataFrame) -> DataFrame:
    """Compress and decompress each message value individually to estimate storage savings."""
    values = messages.select(*MESSAGE_ID, "msg_value").distinct()
    schema = "partition_no bigint, msg_offset bigint, raw_bytes int, packed_bytes int, checksum bigint"
    return map_with_setup(values, Codec, Codec.measure, Codec.release, schema)


def custom_function_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product message's raw and compressed size, with a round-trip checksum."""
    return measure_compression(PRODUCT_MESSAGES.load(spark, data_dir))
