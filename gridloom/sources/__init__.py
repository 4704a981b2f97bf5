"""Readers and writers for folders of files, scenes, images, archives, stored tables and the layer catalog."""
