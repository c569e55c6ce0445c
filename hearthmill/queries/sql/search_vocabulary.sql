WITH documents AS ${search_corpus} SELECT * FROM ${document_vocabulary}
