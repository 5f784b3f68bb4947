-- uses: typed_file_lines, newest_usable_files
SELECT * FROM typed_file_lines WHERE file_id IN (SELECT file_id FROM newest_usable_files)
