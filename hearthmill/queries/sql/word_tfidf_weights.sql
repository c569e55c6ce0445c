WITH documents AS ${search_corpus}, vocabulary AS ${document_vocabulary} SELECT * FROM ${document_weights}
